"""Pipelines, reports and audits built from the operators."""
