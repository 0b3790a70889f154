"""Typed pandas frames for the parsers that run in ``mapInPandas`` tasks.

An empty batch must still carry the output dtypes, or Arrow cannot convert
it to the declared schema; this builds every batch with explicit dtypes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

_DTYPES = {LongType: "int64", IntegerType: "int32", BooleanType: "bool"}


def typed_frame(columns: dict[str, list], schema: StructType) -> pd.DataFrame:
    """A frame with one column per schema field, typed when non-nullable numbers."""
    data = {}
    for f in schema.fields:
        values = columns.get(f.name, [])
        dtype = _DTYPES.get(type(f.dataType))
        data[f.name] = pd.Series(values, dtype=dtype if dtype else "object")
    return pd.DataFrame(data, columns=[f.name for f in schema.fields])


def frame_of_rows(rows: list[tuple], schema: StructType) -> pd.DataFrame:
    names = [f.name for f in schema.fields]
    cols = {n: [r[i] for r in rows] for i, n in enumerate(names)}
    return typed_frame(cols, schema)
