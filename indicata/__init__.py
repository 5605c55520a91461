"""indicata: country-level indicator pipelines on Spark.

The package cleans external-debt, health and food-price tables, reshapes
wide yearly exports into long form, joins them into a country-year panel,
converts local prices to US dollars and produces reports and data-quality
audits. Every step is a DataFrame -> DataFrame transformation, so a caller
composes them into one lazy plan that Catalyst optimises as a whole.

Layout:
    sources    reading and writing: parquet tables, CSV (including
               windows-1252 exports), spreadsheet workbooks, saved rate
               responses
    functions  column expressions (date prefixes, numeric parsing,
               rounding, conditional overrides)
    operators  table operators (projection, cleaning filters, unpivot,
               lookups with checked broadcasts, profiling, as-of joins)
    plans      the pipelines and audits built from those operators
    streaming  the incremental current-state job over price deliveries
    jobs       one entry point per job, taking (spark, tables_root);
               operator_jobs does the same for single operators
    cli        the jobs as command-line Spark applications
"""

__version__ = "0.1.0"
