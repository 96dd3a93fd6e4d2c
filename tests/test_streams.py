"""Streams that get their polls piece by piece: every batch leaves the numbers of all polls so far."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kartflow.sources.tables import SCHEMAS
from kartflow.streaming import orders, parts


def _poll(order_id, created, minute, lines, status="processing", total="10"):
    items = [Row(id=i, name="Tee - L", sku="TS-L", price=price, quantity=n) for i, (price, n) in enumerate(lines)]
    return (order_id, created, status, total, "bKash", "", Row(first_name="A", last_name="B", phone="010", state="BD-13"),
            Row(address_1="x", city="y"), items, dt.datetime(2026, 4, 30, 12, minute))


# made-up polls: the second poll of order 1 arrives first, and order 20,000 lies in another part
POLLS = [
    [_poll(1, "2026-04-29T20:00:00", 9, [(10.0, 7), (3.0, 1)], "shipped", "73")],
    [_poll(20_000, "2026-04-29T18:10:00", 5, [(5.0, 2)]), _poll(2, "2026-04-29T18:00:00", 5, [(1.0, 1)], total="1")],
    [_poll(1, "2026-04-28T20:00:00", 1, [(10.0, 2), (3.0, None)])],
    [_poll(1, "2026-04-29T20:00:00", 9, [(10.0, 7), (3.0, 1)], "shipped", "73"), _poll(3, None, 2, [])],
]


@pytest.fixture
def landed(spark, tmp_path):
    def land(polls):
        spark.createDataFrame(polls, SCHEMAS["store_orders"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "polls"))
        return str(tmp_path / "polls")

    return land


def _earliest(polls):
    lines = {}
    for order_id, created, *_, items, polled_at in sorted((p for batch in polls for p in batch), key=lambda p: p[-1]):
        for item in items:
            lines.setdefault((order_id, item.id), (created, item.price, item.quantity or 0))
    return lines


def test_totals_follow_each_batch(spark, tmp_path, landed):
    holidays = spark.createDataFrame([(dt.date(2026, 4, 29),)], "day date")
    for n in range(1, len(POLLS) + 1):
        source = landed(POLLS[n - 1])
        totals = {r["shift_day"]: r for r in orders.stream_shift_totals(spark, source, holidays, str(tmp_path / "totals")).collect()}
        hours = {r["hour_start"]: r for r in orders.stream_intake_by_hour(spark, source, holidays, str(tmp_path / "hours")).collect()}
        wanted, by_hour = {}, {}
        for (order_id, _), (created, price, quantity) in _earliest(POLLS[:n]).items():
            # all these orders were made after 17:30 of 28 or 29 April; 29 April is a holiday and the shift of 30 April starts on 28 April
            row = wanted.setdefault(dt.date(2026, 4, 30), [0, 0, 0])
            hour = by_hour.setdefault(dt.datetime.fromisoformat(created).replace(minute=30) - dt.timedelta(hours=created[14:16] < "30"), [set(), 0, 0])
            row[0], row[1], row[2] = row[0] + 1, row[1] + quantity, row[2] + price * quantity
            hour[0].add(order_id)
            hour[1], hour[2] = hour[1] + 1, hour[2] + quantity
        assert {day: [r["lines"], r["quantity"], r["revenue"]] for day, r in totals.items()} == wanted
        assert {h: [r["orders"], r["lines"], r["quantity"]] for h, r in hours.items()} == {h: [len(v[0]), *v[1:]] for h, v in by_hour.items()}
        assert len(spark.read.parquet(str(tmp_path / "totals" / "totals")).select("batch_id").distinct().collect()) == n


def test_order_state_rewrites_only_touched_parts(spark, tmp_path, landed):
    holidays = spark.createDataFrame([], "day date")
    for polls in POLLS:
        source = landed(polls)
        state = orders.stream_order_state(spark, source, holidays, str(tmp_path / "state")).collect()
    assert sorted((r["order_id"], r["status"], r["order_total"]) for r in state) == [
        (1, "shipped", 73), (2, "processing", 1), (3, "processing", 10), (20_000, "processing", 10)]
    written = spark.read.parquet(str(tmp_path / "state" / "state")).select("batch_id", "part").distinct().collect()
    assert sorted(map(tuple, written)) == [(0, 0), (1, 0), (1, 2), (2, 0), (3, 0)]
    kpis = spark.read.parquet(str(tmp_path / "state" / "kpis")).where("batch_id = 3").first()
    assert (kpis["items"], kpis["revenue"], kpis["orders"], kpis["avg_basket_value"]) == (11, 94, 4, 23.5)
    flags = spark.read.parquet(str(tmp_path / "state" / "partitions")).where("batch_id = 1")
    assert sorted(r["order_id"] for r in flags.collect()) == [1, 2, 20_000]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    rows = lambda values: spark.createDataFrame([(v // 10, v, n) for v, n in values], "part long, id long, n long")
    table = parts.PartTable(spark, str(tmp_path), "t", lambda df: df.groupBy("part", "id").agg(F.max("n").alias("n")))
    table.merge(rows([(1, 1), (11, 5)]), 0)
    for _ in range(2):
        changed = table.merge(rows([(1, 3), (2, 1)]), 1)
        assert sorted(map(tuple, changed.collect())) == [(0, 1, 3), (0, 2, 1)]
    assert sorted(map(tuple, table.current(changed.schema).collect())) == [(0, 1, 3), (0, 2, 1), (1, 11, 5)]
