"""The ``cells`` table: one row per distinct (column, value).

Profiling and detection work per distinct value rather than per cell, so the
number of table scans does not grow with the number of columns and each regex
runs once per distinct value.  ``cells`` is built by unpivoting the text
columns and aggregating with a partial (map-side) hash aggregate, so a value
held by a third of all rows collapses to one row per map task before the
shuffle.

Schema: ``[*by], column, value, n, first_row`` where ``n`` counts rows holding
the value and ``first_row`` is the least row id holding it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_cells(df: DataFrame, columns: Sequence[str], row_id: str = "row_id",
                  by: Sequence[str] = ()) -> DataFrame:
    """Long form ``[*by], row_id, column, value``, one row per cell (nulls kept)."""
    casted = df.select(row_id, *by, *[F.col(c).cast("string").alias(c) for c in columns])
    return casted.unpivot([row_id, *by], list(columns), "column", "value")


def cells(df: DataFrame, columns: Sequence[str], row_id: str = "row_id",
          by: Sequence[str] = ()) -> DataFrame:
    long = unpivot_cells(df, columns, row_id, by)
    return long.groupBy(*by, "column", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min(row_id).alias("first_row"))
