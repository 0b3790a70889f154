"""Reading stored tables: scans are spread over task slots only when needed."""

import os

from cellguard.sources.tables import read_table, spread


def test_single_split_scan_is_spread_by_its_id(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(0, 1000).withColumnRenamed("id", "row_id").coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    assert df.rdd.getNumPartitions() == 1
    spread_df = spread(df, "row_id")
    slots = spark.sparkContext.defaultParallelism
    assert spread_df.rdd.getNumPartitions() == slots
    assert sorted(r[0] for r in spread_df.collect()) == list(range(1000))


def test_scan_with_enough_splits_is_left_alone(spark):
    slots = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, numPartitions=slots * 2)
    assert spread(df, "id") is df


def test_growing_tables_are_read_whole(spark, small):
    rows = read_table(spark, small, "school_rows")
    stored = spark.read.parquet(os.path.join(small, "school_rows.parquet"))
    assert rows.count() == stored.count()
    assert rows.rdd.getNumPartitions() >= min(spark.sparkContext.defaultParallelism,
                                              stored.rdd.getNumPartitions())
