"""Physical plan shapes the jobs rely on for scale."""

import contextlib
import io
import re

from tickwork.operators import indicators
from tickwork.plans import bars, refresh


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    text = _plan(df)
    # Adaptive plans print the final plan first, then the initial one.
    return text.split("+- == Initial Plan ==")[0]


def test_feature_table_stays_in_the_jvm_with_two_exchanges(spark, odd):
    plan = _final_plan(bars.feature_rows(spark, odd))
    assert "Python" not in plan and "ArrowEval" not in plan
    # One exchange de-duplicates (symbol, date) after a map-side partial
    # aggregate; one clusters by symbol for every indicator window.
    assert plan.count("Exchange hashpartitioning") == 2


def _read_schemas(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return [line.split(":", 1)[1].strip() for line in out.getvalue().splitlines() if line.startswith("ReadSchema:")]


def test_calendar_fields_read_only_keys_and_date_text(spark, odd):
    schemas = _read_schemas(bars.calendar_features(spark, odd))
    assert schemas == ["struct<symbol:string,trade_date:string>"]


def test_merge_is_one_aggregate_over_both_sides(spark, odd):
    plan = _final_plan(refresh.merge_keep_last(spark, odd))
    assert "Join" not in plan
    # One exchange cleans the stored history, one merges; copies of deliveries cost none.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan


def test_deliveries_are_filtered_before_they_move(spark, odd):
    """Fetch windows are broadcast, so rows outside them are dropped below the first exchange."""
    plan = _final_plan(refresh.landed_range_scan(spark, odd))
    landed = plan[: plan.index("landed_bars")].splitlines()
    path = [line for line in landed if "Join" in line or "Exchange hashpartitioning" in line]
    assert "BroadcastHashJoin" in path[-1] or "BroadcastHashJoin" in path[-2]


def test_months_of_fetch_windows_are_not_broadcast(spark, odd):
    """A window of decades has hundreds of months; only whole windows are small."""
    plan = _final_plan(refresh.landed_range_scan(spark, odd))
    broadcast = [part.split("Exchange hashpartitioning")[0] for part in plan.split("BroadcastExchange")[1:]]
    assert broadcast and not any("Generate explode(sequence" in part for part in broadcast)
    assert "SortMergeJoin" in plan


def test_feature_table_is_written_by_code_that_the_jvm_compiles(spark, monkeypatch):
    key = "spark.sql.codegen.hugeMethodLimit"
    before, used = spark.conf.get(key), []
    monkeypatch.setattr(bars, "feature_rows", lambda *_: spark.range(1))
    monkeypatch.setattr(bars, "write_table", lambda rows, path: used.append(int(spark.conf.get(key))) or rows)
    bars.feature_table(spark, "unused")
    assert len(used) == 1 and used[0] <= 8000
    assert spark.conf.get(key) == before


def test_more_bars_are_dealt_to_more_window_tasks(spark, odd, monkeypatch):
    monkeypatch.setattr(indicators, "TASK_ROWS", 20)
    tasks = bars.stored_history(spark, odd).count() // 20
    assert tasks > 100
    plan = bars.feature_rows(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(symbol#\d+, {tasks}\)", plan)
