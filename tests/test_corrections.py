"""Corrected and deleted lines: the star tables equal a rebuild from the lines that remain."""

from __future__ import annotations

import json
import random

import pytest

from dukaflow.operators import star
from dukaflow.schemas import CHANGE_ENVELOPES, DECODED_LINE_FIELDS, TRANSACTIONS_TOPIC
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource
from dukaflow.streaming import corrections
from tests.conftest import normalized

NAMES = [n for n, _ in DECODED_LINE_FIELDS]


def _line(rng: random.Random) -> dict:
    """A made-up row image; few keys, so that lines meet in groups, and some nulls."""
    quantity = rng.choice([None, 1, 2, 3])
    return {"customer_name": rng.choice(["Ann", "ann ", None]), "crm": rng.choice(["C1", "C2", "C3"]), "credit_limit": rng.randint(1, 9),
            "location": rng.choice(["N", "S", None]), "invoice_number": rng.randint(1, 6), "order_date": 19000 + rng.randint(0, 2),
            "order_time": rng.choice([None, 1, 5, 86_400_000_000]), "product_name": rng.choice(["p", "q"]),
            "product_code": rng.choice(["P1", "P2"]), "quantity": quantity, "weight": 1,
            "total_weight": quantity, "price": 2, "total_price": quantity and 2 * quantity}


def _history(seed: int) -> tuple[list[dict], list[dict], list[dict]]:
    """(lines at first, events, lines that remain)."""
    rng = random.Random(seed)
    first = [_line(rng) for _ in range(12)]
    now, events = list(first), []
    for k in range(40):
        op = rng.choice("ccudd") if now else "c"
        before = now.pop(rng.randrange(len(now))) if op in "ud" else None
        after = _line(rng) if op in "cu" else None
        if after:
            now.append(after)
        events.append({"op": op, "before": before, "after": after, "ts_ms": k, "source": {"table": "transactions", "ts_ms": k}})
    return first, events, now


def _lines(spark, rows: list[dict]):
    text = [(json.dumps(r),) for r in rows]
    columns = [f"cast(date_from_unix_date(order_date) as date) as order_date" if n == "order_date" else n for n in NAMES]
    schema = ", ".join(f"{n} {'int' if n == 'order_date' else t.simpleString()}" for n, t in DECODED_LINE_FIELDS)
    return spark.createDataFrame(text, "j string").selectExpr(f"inline(array(from_json(j, '{schema}')))").selectExpr(*columns)


def _send(spark, folder: str, values: list[str | None], offset: int) -> None:
    rows = [(None, None if v is None else v.encode(), TRANSACTIONS_TOPIC, 0, offset + k, None, 0) for k, v in enumerate(values)]
    spark.createDataFrame(rows, CHANGE_ENVELOPES.schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed, cuts", [(1, [0, 40]), (2, [0, 7, 8, 25, 40])])
def test_tables_equal_a_rebuild_for_any_split(spark, seed, cuts):
    first, events, remaining = _history(seed)
    values = [json.dumps(e) for e in events]
    root = new_run_dir(spark, "test-corrections")
    store, source = TableStore(spark, f"{root}/store"), TopicSource(path=f"{root}/topic", max_per_trigger=1)
    for a, b in zip(cuts, cuts[1:]):
        # Some events come again, also ones of earlier runs; tombstones and a broken value are in between.
        _send(spark, source.path, [*values[a:b], values[max(0, a - 1)], None, '{"op": "u"', values[a]], 100 * a)
        corrections.apply_corrections(spark, source, store, f"{root}/checkpoint", _lines(spark, first))
    lines = _lines(spark, remaining)
    for name in star.STAR_TABLE_NAMES:
        want = normalized(star.build(name, lines).collect())
        assert normalized(corrections.read_corrected(store, name).collect()) == want, name
    assert {r.reason for r in corrections.rejected_events(store).collect()} == {"not a JSON object"}
    corrections.compact_corrections(store)
    assert normalized(corrections.read_corrected(store, "customer").collect()) == normalized(star.build("customer", lines).collect())


def test_a_batch_stored_before_a_stop_counts_once(spark, monkeypatch):
    first, events, remaining = _history(3)
    root = new_run_dir(spark, "test-corrections")
    store, source = TableStore(spark, f"{root}/store"), TopicSource(path=f"{root}/topic")
    _send(spark, source.path, [json.dumps(e) for e in events], 0)
    append = TableStore.append

    def stopped(self, tables, batch_id, writer, note=""):
        commit = append(self, tables, batch_id, writer, note)
        if writer != corrections.EXISTING:
            raise RuntimeError("stopped after the commit")
        return commit

    monkeypatch.setattr(TableStore, "append", stopped)
    with pytest.raises(Exception, match="stopped after the commit"):
        corrections.apply_corrections(spark, source, store, f"{root}/checkpoint", _lines(spark, first))
    monkeypatch.undo()
    corrections.apply_corrections(spark, source, store, f"{root}/checkpoint", _lines(spark, first))
    assert (normalized(corrections.read_corrected(store, "sales").collect())
            == normalized(star.build("sales", _lines(spark, remaining)).collect()))
