from cellguard.operators import clean as K
from cellguard.sources.tables import read_table, registry_rows
from cellguard.spec import REGISTRY
from cellguard.streaming import jobs


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_clean_equals_batch_clean(spark, small, out_dir):
    streamed = jobs.run_stream_clean(spark, small, f"{out_dir}/clean")
    batch = K.clean_table(K.stage(registry_rows(spark, small), REGISTRY))
    assert streamed.columns == batch.columns
    assert same(streamed, batch)
    # a rerun over the same checkpoint adds nothing
    again = jobs.run_stream_clean(spark, small, f"{out_dir}/clean")
    assert again.count() == batch.count()


def test_stream_counts_equal_batch_counts(spark, small, out_dir):
    rows = read_table(spark, small, "school_rows")
    q = jobs.run_ingest_quality(spark, small, f"{out_dir}/q")
    assert same(q, jobs.ingest_quality(rows))
    d = jobs.run_arrivals_by_day(spark, small, f"{out_dir}/d")
    assert same(d, jobs.arrivals_by_day(rows))
    again = jobs.run_arrivals_by_day(spark, small, f"{out_dir}/d")
    assert same(again, d)


def test_streams_read_a_table_of_part_files_and_go_on_with_new_ones(spark, small, out_dir):
    rows = read_table(spark, small, "school_rows")
    first, second = rows.filter("row_id % 5 > 0"), rows.filter("row_id % 5 = 0")
    first.repartition(4, "row_id").write.parquet(f"{out_dir}/t/school_rows.parquet")
    second.write.parquet(f"{out_dir}/t/school_rows_old.parquet")  # a neighbour that is no part of the table
    assert same(jobs.run_ingest_quality(spark, f"{out_dir}/t", f"{out_dir}/q"), jobs.ingest_quality(first))
    assert same(jobs.run_arrivals_by_day(spark, f"{out_dir}/t", f"{out_dir}/d"), jobs.arrivals_by_day(first))
    assert jobs.run_stream_clean(spark, f"{out_dir}/t", f"{out_dir}/c").count() == first.count()
    second.write.mode("append").parquet(f"{out_dir}/t/school_rows.parquet")
    assert same(jobs.run_ingest_quality(spark, f"{out_dir}/t", f"{out_dir}/q"), jobs.ingest_quality(rows))
    assert same(jobs.run_arrivals_by_day(spark, f"{out_dir}/t", f"{out_dir}/d"), jobs.arrivals_by_day(rows))
    assert jobs.run_stream_clean(spark, f"{out_dir}/t", f"{out_dir}/c").count() == rows.count()
