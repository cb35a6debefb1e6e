"""Physical plans: built-in expressions only, pruned scans, partial aggregation, no whole-table windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dukaflow.jobs import changes, quality, reports, star


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("job", [star.fact_sales, star.dim_customer, star.dim_time, reports.daily_revenue,
                                 reports.customer_daily_amounts, changes.decode_date_time],
                         ids=lambda j: j.__name__)
def test_no_python_and_pruned_scan(spark, small, job):
    df = job(spark, small)
    assert "Python" not in _plan(df)
    read = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(df, "formatted"))
    assert read and all(len(r.split(",")) < 14 for r in read)


def test_sums_aggregate_before_the_shuffle(spark, small):
    plan = _plan(star.fact_sales(spark, small))
    assert "partial_sum" in plan


def test_copies_are_brought_together_before_they_are_counted(spark, small):
    plan = _plan(quality.duplicate_lines(spark, small))
    # A plan is printed from its end to its start.
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
