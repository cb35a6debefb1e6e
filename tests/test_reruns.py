"""Runs that stop half-way, lines that come late, and writers that share a store."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dukaflow.operators import changes
from dukaflow.plans import backfill, etl
from dukaflow.plans.staging import build_staging, read_staging
from dukaflow.schemas import WAREHOUSE_TABLES
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, read_catalogs, read_input
from dukaflow.sources.tables import table_path
from dukaflow.streaming.staging import stream_star_schema
from tests.conftest import normalized


class Stop(Exception):
    pass


def _warehouse(folders):
    return {s.name: normalized(folders.warehouse.read(s.name).collect()) for s in WAREHOUSE_TABLES.values()}


@pytest.fixture(scope="module")
def inputs(spark, small):
    folder = tempfile.mkdtemp(prefix="rerun-")
    lines = read_input(spark, small, "transaction_lines").filter("crm < 'CRM000004'")
    lines.coalesce(1).write.parquet(f"{folder}/lines")
    products, customers = read_catalogs(spark, small)
    requests = read_input(spark, small, "order_requests").filter("order_id % 4 = 0")
    whole = etl.EtlFolders(spark, f"{folder}/whole")
    etl.incremental_etl(spark, whole, requests, customers, products, f"{folder}/lines")
    return requests, customers, products, f"{folder}/lines", _warehouse(whole)


# A run makes seven commits: source table, snapshot, intake, staging, new warehouse tables, publication.
@pytest.mark.parametrize("nth,after_commit", [(1, True), (2, True), (3, False), (4, True), (6, False)])
def test_run_stopped_at_a_commit_can_be_repeated(spark, inputs, monkeypatch, nth, after_commit):
    requests, customers, products, lines, want = inputs
    root, seen, commit = tempfile.mkdtemp(prefix="stopped-"), [0], TableStore._commit

    def stopping(self, *args, **kwargs):
        seen[0] += 1
        if seen[0] == nth and not after_commit:
            raise Stop
        commit(self, *args, **kwargs)
        if seen[0] == nth:
            raise Stop

    with monkeypatch.context() as m:
        m.setattr(TableStore, "_commit", stopping)
        with pytest.raises(Exception):
            etl.incremental_etl(spark, etl.EtlFolders(spark, root), requests, customers, products, lines)
    folders = etl.EtlFolders(spark, root)
    etl.incremental_etl(spark, folders, requests, customers, products, lines)
    assert _warehouse(folders) == want


def test_backfill_and_stream_share_a_store(spark, small):
    lines = read_input(spark, small, "transaction_lines").filter("crm < 'CRM000004'")
    topic = TopicSource(path=table_path(small, "change_messages"))
    accepted, _ = changes.decode_messages(spark.read.parquet(topic.path))
    both = TableStore(spark, tempfile.mkdtemp(prefix="both-"))
    as_lines = accepted.withColumn("invoice_number", F.col("invoice_number").cast("string"))
    build_staging(both, lines.unionByName(as_lines.select(*lines.columns)))
    want = normalized(read_staging(both, "sales").collect())
    for backfill_first in (True, False):
        root = tempfile.mkdtemp(prefix="shared-")
        store = TableStore(spark, f"{root}/store")
        steps = [lambda: backfill.backfill_by_day(store, lines, 400),
                 lambda: stream_star_schema(spark, topic, store, f"{root}/checkpoint", ("sales",), False)]
        for step in steps if backfill_first else steps[::-1]:
            step()
        steps[1]()  # nothing new: changes nothing
        assert normalized(read_staging(store, "sales").collect()) == want


def test_new_checkpoint_reads_the_topic_again(spark, small):
    topic = TopicSource(path=table_path(small, "change_messages"))
    root = tempfile.mkdtemp(prefix="anew-")
    store = TableStore(spark, f"{root}/store")
    units = []
    for checkpoint in ("a", "a", "b"):
        stream_star_schema(spark, topic, store, f"{root}/{checkpoint}", ("inventory_track",), False)
        units.append(read_staging(store, "inventory_track").agg(F.sum("total_quantity")).first()[0])
    assert units[1] == units[0] and units[2] == 2 * units[0]


# Made-up messages; each has one field of another JSON type than declared.
GOOD = '"crm":"C1","invoice_number":"INV1","order_date":1,"product_code":"P1"'


@pytest.mark.parametrize("value,field,want", [
    (f'{{{GOOD},"price":"12.50"}}', "price", None),
    (f'{{{GOOD},"price":12.5}}', "price", "12.50"),
    (f'{{{GOOD},"quantity":"3"}}', "quantity", None),
    (f'{{{GOOD},"location":{{"a":1}}}}', "location", None),
    (f'{{{GOOD},"location":true}}', "location", None),
    (f'{{{GOOD.replace(chr(34) + "INV1" + chr(34), "42")}}}', "invoice_number", "42"),
    (f'{{{GOOD.replace(chr(34) + "C1" + chr(34), "123")}}}', "reason", "missing crm"),
    (f'{{{GOOD}}} more', "reason", "not a JSON object"),
    (f'{{{GOOD}}}]', "reason", "not a JSON object"),
])
def test_fields_keep_only_their_json_type(spark, value, field, want):
    rows = spark.createDataFrame([(0, 0, value.encode())], "partition int, offset long, value binary")
    got = changes.decode_lines(rows).first()[field]
    assert (None if got is None else str(got)) == want


def test_envelopes_keep_digits_and_reject_other_types(spark):
    # Made-up envelopes.
    values = ['{"op":"c","source":{"table":"t"},"after":{"n":12345678901234567890.12}}', '{"op":1,"after":{}}']
    rows = spark.createDataFrame([("t", 0, i, v.encode()) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, value binary")
    assert [r.after_json for r in changes.unwrap_changes(rows).collect()] == ['{"n":12345678901234567890.12}']
    assert {r.op: r.envelopes for r in changes.op_report(rows).collect()} == {"c": 1, "invalid": 1}
