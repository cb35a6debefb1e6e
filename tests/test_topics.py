"""Reports over change topics, with expected values worked out by hand or by sorting."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from dukaflow.jobs import changes as jobs
from dukaflow.jobs import quality, streams
from dukaflow.operators import topics
from dukaflow.operators.percentiles import exact_percentiles
from dukaflow.plans.repair import REMOVED, repair_double_inserts
from dukaflow.schemas import CHANGE_MESSAGES, TRANSACTIONS_TOPIC
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, read_input
from dukaflow.streaming import late
from tests.conftest import assert_same_rows, normalized

UTC = dt.timezone.utc


@pytest.mark.parametrize("job, sql", [
    (jobs.message_field_report, jobs.MESSAGE_FIELD_REPORT_SQL), (jobs.capture_delay, jobs.CAPTURE_DELAY_SQL),
    (quality.repair_double_inserts, quality.REPAIR_DOUBLE_INSERTS_SQL), (streams.stream_late_lines, streams.STREAM_LATE_LINES_SQL)])
def test_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _topic(spark, values: list, when: list[dt.datetime], topic: str = TRANSACTIONS_TOPIC):
    """Made-up messages."""
    rows = [(None, v if v is None or isinstance(v, bytes) else json.dumps(v).encode(), topic, 0, k, t, 0)
            for k, (v, t) in enumerate(zip(values, when))]
    return spark.createDataFrame(rows, CHANGE_MESSAGES.schema)


def _line(day: int, time: int | None, price: int = 1, **more) -> dict:
    return {"crm": "C", "invoice_number": 1, "order_date": day, "order_time": time, "product_code": "P", "total_price": price,
            "quantity": 1, "location": "N", **more}


def test_percentiles_equal_sorting_with_one_hot_group(spark):
    rng = random.Random(6)
    values = {"hot": [rng.choice([rng.randint(-9, 9), rng.randint(-2**62, 2**62), 5]) for _ in range(3000)],
              "two": [7, -7], "one": [2**63 - 1], None: [1, 2, 3]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "day string, delay long")
    got = exact_percentiles(rows, "day", "delay", {"half": 50, "most": 99}).collect()

    def at(vs: list[int], percent: int) -> int:
        return sorted(vs)[-(-len(vs) * percent // 100) - 1]

    assert {r.day: (r.half, r.most) for r in got} == {g: (at(vs, 50), at(vs, 99)) for g, vs in values.items()}


def test_fields_are_found_whatever_they_are(spark):
    early, later = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC)
    values = [{"crm": "C", "quantity": "2", "x.y": {"a": 1}}, {"crm": None, "quantity": 2.5, "x.y": [1], "Crm": True}, b"[1]", None, b'{"crm": 1']
    got = topics.message_field_report(_topic(spark, values, [later, early, early, early, early])).collect()
    assert {(r.field, r.json_type): (r.messages, r.fits) for r in got} == {
        ("crm", "string"): (1, True), ("crm", "null"): (1, True), ("quantity", "string"): (1, False), ("quantity", "number"): (1, True),
        ("x.y", "object"): (1, False), ("x.y", "array"): (1, False), ("Crm", "boolean"): (1, False)}
    both = topics.message_field_report(_topic(spark, [{"crm": "a"}, {"crm": "b"}], [later, early], "other")).first()
    assert (both.messages, both.fits, both.last_seen - both.first_seen) == (2, False, dt.timedelta(days=1))


def test_delay_counts_from_the_shops_clock(spark):
    day = (dt.date(2024, 1, 2) - dt.date(1970, 1, 1)).days
    # 22:00 UTC is 01:00 of the next day at the shop.
    arrived = dt.datetime(2024, 1, 1, 22, tzinfo=UTC)
    messages = _topic(spark, [_line(day, 3_600_000_000), _line(day, 0), _line(day, None), _line(day, 7_200_000_000)], [arrived] * 4)
    got = topics.capture_delay(topics.capture_delays(messages)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 2), 3, 0, 3_600_000_000, 3_600_000_000)]


@pytest.mark.parametrize("files", [1, 3])
def test_late_lines_name_the_rows_they_changed(spark, files):
    today, arrived = (dt.date(2024, 1, 20) - dt.date(1970, 1, 1)).days, dt.datetime(2024, 1, 20, 9, tzinfo=UTC)
    # The first two are late and tie for their date's latest time; the customer's latest line is the third.
    values = [_line(today - 8, 5, 10), _line(today - 8, 5, 20), _line(today, 1, 5), _line(today - 7, 9, 7, crm="D"), _line(today - 30, 1, 2, crm="D")]
    root = new_run_dir(spark, "test-late")
    source, store = TopicSource(path=f"{root}/topic", max_per_trigger=1), TableStore(spark, f"{root}/store")
    rows = _topic(spark, values, [arrived] * 5)
    for k in range(files):
        rows.filter(F.col("offset") % files == k).coalesce(1).write.mode("append").parquet(source.path)
        late.stream_late_lines(spark, source, store, f"{root}/checkpoint")
    got = {(r.offset, r.table_name): r for r in late.changed_rows(store).collect()}
    sums = {"sales", "invoices", "logistics", "inventory_track"}
    assert set(got) == {(o, t) for o in (0, 1, 4) for t in sums | {"time"}}
    assert got[0, "sales"].total_amount == got[1, "invoices"].total_amount == 30.0
    assert (got[4, "sales"].total_amount, got[4, "invoices"].crm, got[4, "sales"].crm) == (2.0, "D", None)
    assert got[0, "sales"].open_from == dt.date(2024, 1, 13) and got[0, "logistics"].total_amount is None


def test_second_repair_removes_nothing(spark, small):
    lines = read_input(spark, small, "transaction_lines")
    root = new_run_dir(spark, "test-repair")
    source, staging = TableStore(spark, f"{root}/source"), TableStore(spark, f"{root}/staging")
    first = repair_double_inserts(source, staging, lines)
    removed = first.agg(F.sum("removed_lines")).first()[0]
    assert removed == lines.count() - lines.distinct().count() == source.read(REMOVED).agg(F.sum("copies")).first()[0] > 0
    repaired = source.read("transactions")
    assert normalized(repaired.collect()) == normalized(lines.distinct().collect())
    assert repair_double_inserts(source, staging, repaired).count() == 0
