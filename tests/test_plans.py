"""Plan shape: native expressions only, no keyless joins, pushdown to the scan."""

from __future__ import annotations

import pytest

from stylepulse import jobs

PLANNED = [
    jobs.master_table_live_date, jobs.trailing_window, jobs.window_kpis, jobs.top_styles, jobs.high_return_styles,
    jobs.duplicate_order_lines, jobs.uncatalogued_styles, jobs.size_allocation, jobs.watchlist_backfill,
    jobs.forecast_backtest, jobs.approx_top_styles, jobs.csv_cells, jobs.validate_upload_files,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_no_python_udfs_or_keyless_joins(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job.__name__} plans {node}"


def _read_schema(plan: str) -> str:
    return plan[plan.index("ReadSchema"):].split("\n")[0]


def test_scans_read_only_needed_columns(spark, tiny_dir):
    from stylepulse.operators.conform import conform_returns
    from stylepulse.plans import returns
    from stylepulse.sources.exports import read_export

    raw = _read_schema(_plan(returns.returns_summary(conform_returns(read_export(spark, tiny_dir, "return_export")))))
    assert "return_type" in raw and "quantity" in raw
    assert "return_reason" not in raw and "brand" not in raw and "style_id" not in raw
    typed = _read_schema(_plan(jobs.returns_summary(spark, tiny_dir)))
    assert "units_returned" in typed and "is_rto" in typed and "reason" not in typed


def test_date_windows_push_down_to_the_conformed_scan(spark, tiny_dir):
    plan = _plan(jobs.trailing_window(spark, tiny_dir))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "order_date" in pushed


def test_master_plan_shuffles_each_input_once_at_scale(spark, tiny_dir):
    """With broadcasts off (sides too big to broadcast), the catalog, the sales
    aggregate and the returns aggregate are each shuffled once by style key,
    and both sort-merge joins reuse those distributions."""
    from stylepulse.plans import master

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = master.master_from_base(jobs._base(spark, tiny_dir))
        plan = df._jdf.queryExecution().executedPlan().toString()
        df.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3 and all("style_key" in line for line in exchanges)
    assert plan.count("SortMergeJoin") == 2
