"""Results that must not depend on how large or how laid out the input is."""

import pytest
from pyspark.sql import functions as F

from kartflow.operators import baskets, sales
from kartflow.operators.common import global_row_number
from kartflow.plans import sales as sales_jobs
from kartflow.plans import streams
from kartflow.sources.snapshots import HistoryStore


def test_every_rank_once_on_a_large_table(spark):
    rows = spark.range(150_000).select(F.xxhash64("id").alias("amount"), "id", F.repeat(F.lit("x"), 50).alias("more"))
    ranked = global_row_number(rows, [F.col("amount").desc(), F.col("id")])
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count("*")).first()[:] == (150_000, 1, 150_000, 150_000)


def test_no_orders(spark, tables_dir):
    lines = sales_jobs.sales_lines(spark, tables_dir)
    assert sales.basket_metrics(lines.limit(0)).first()[:] == (0.0, 0.0, 0, 0.0)
    without_phones = baskets.association_rules(lines.withColumn("phone", F.lit(None).cast("string")))
    assert {r["support"] for r in without_phones.limit(5).collect()} == {None}


@pytest.mark.parametrize("job", [streams.stream_order_lines, streams.stream_shift_totals, streams.stream_order_state])
def test_streams_read_a_folder_of_files(spark, tables_dir, tmp_path, job):
    for name in ("store_orders", "holiday_ranges"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    as_file, as_folder = (sorted(map(str, job(spark, d).collect())) for d in (tables_dir, str(tmp_path)))
    assert as_file and as_file == as_folder


def test_history_loses_no_record(spark, tmp_path):
    store = HistoryStore(spark, "kpis", str(tmp_path / "history"))
    assert store.read("n long").count() == 0
    store.append(spark.range(3).toDF("n"))
    assert store.read("n long").count() == 3
    store.append(spark.createDataFrame([("no number",)], "n string"))
    with pytest.raises(Exception):
        store.read("n long").collect()
