"""Plan checks: native jobs keep Python out of the plan, and nothing sends raw
rows to a single partition (only small per-bucket summaries may go there)."""

import os

import pytest

from kestrel.plans import lines, numbers, orders, ticks, words

NATIVE = [
    (words, "socket_word_count_running"), (words, "word_count_totals"),
    (orders, "province_max_by_running"), (orders, "province_city_money_totals"),
    (numbers, "count_window_number_sum"), (numbers, "proc_session_number_sum"),
    (ticks, "tick_tumbling_total"), (ticks, "tick_session_word_count"), (ticks, "stamped_session_total"),
    (lines, "count_window_per_line"), (lines, "feed_activity_sessions"),
]


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", NATIVE, ids=[n for _, n in NATIVE])
def test_native_plan(spark, data_root, module, name):
    plan = executed_plan(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    lines_ = plan.split("\n")
    for i, line in enumerate(lines_):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines_[i + 1:i + 4])
            # Allowed: one row per bucket, or the (at most two) boundary sessions per bucket.
            assert "HashAggregate" in below or "_sess_local" in below, \
                f"single partition over raw rows:\n{line}\n{below}"


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    from kestrel.plans import broker

    plan = executed_plan(broker.topic_lines(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "EqualTo(topic,wordfeed)" in scan
    assert "msg_key" not in scan.split("ReadSchema:")[1]


def test_word_totals_combine_map_side(spark, data_root):
    plan = executed_plan(words.word_count_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan
