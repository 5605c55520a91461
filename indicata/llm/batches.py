"""Run a vectorised function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.llm.fingerprints import slices, text_bytes


def with_text_columns(
    table: DataFrame,
    text: Column,
    keep: Sequence[str],
    compute: Callable[[np.ndarray, np.ndarray], Sequence[pa.Array | np.ndarray]],
    fields: T.StructType | str,
) -> DataFrame:
    """One row per row of ``table``: the columns ``keep`` as struct ``row``,
    then ``fields`` as ``compute(data, offsets)`` returns them for a batch of
    texts lying end to end. Kept columns sit in a struct, so their names
    cannot clash with the new ones."""
    if isinstance(fields, str):
        fields = T.StructType.fromDDL(fields)
    rows = table.select(F.struct(*[table[f"`{c}`"] for c in keep]).alias("row"), text.alias("text"))
    names = ["row", *fields.names]

    def run(batches):
        for batch in slices(batches, "text"):
            made = compute(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(_as_arrow, made)], names)

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *fields.fields]))


def _as_arrow(values):
    return values if isinstance(values, pa.Array) else pa.array(values)
