"""Row numbers within groups without putting a whole group in one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts each group in a
single task.  For a group that holds most of the table (all distinct values of
a free-text column, say) that is one task for the whole column.
:func:`rank_within` gives the same numbers from a range-partitioned global sort:

1. range-partition and sort by (group, order) - balanced, parallel;
2. tag rows with ``monotonically_increasing_id`` (partition index in the high
   bits, position in the low 33 bits) and checkpoint, so later jobs see the
   same tags;
3. count rows per (partition, group) - at most partitions x groups rows;
4. prefix-sum those counts per group and add them to the in-partition position.

Orders must be total (break ties with a unique column) for the numbers to be
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import materialize

_LOW_BITS = (1 << 33) - 1


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    keys = [F.col(g) for g in group] + list(order)
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_tag", F.monotonically_increasing_id()))
    tagged = materialize(tagged)
    tagged = tagged.withColumn("_part", F.shiftright("_tag", 33)) \
                   .withColumn("_pos", F.col("_tag").bitwiseAND(F.lit(_LOW_BITS)))
    spans = tagged.groupBy("_part", *group).agg(F.min("_pos").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = tagged.join(spans.select("_part", *group, "_first", "_before"), ["_part", *group])
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return out.withColumn(name, rank).drop("_tag", "_part", "_pos", "_first", "_before")
