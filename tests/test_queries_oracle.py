"""Every job that has an SQL statement of its result matches DuckDB over the same tables."""

import os

import pytest

from kestrel.plans import broker, enriched, lines, numbers, orders, outputs, state, ticks, trends, users, words
from tests.oracle import assert_same

JOBS = [
    (words, "tokenize_lines"), (words, "upper_case_lines"), (words, "word_count_totals"),
    (words, "socket_word_count_running"), (words, "word_count_skip_error_words"),
    (words, "word_count_by_reduce"), (words, "word_count_fold_from_100"),
    (orders, "parse_order_lines"), (orders, "province_city_money_running"),
    (orders, "province_city_money_totals"), (orders, "province_money_running_first_city"),
    (orders, "province_max_money_running"), (orders, "province_min_money_running"),
    (orders, "province_max_by_running"), (orders, "province_min_by_running"),
    (orders, "province_best_order_final"), (orders, "province_revenue_per_minute"),
    (numbers, "parse_number_lines"), (numbers, "number_lines_keep_even"), (numbers, "split_even_odd"),
    (numbers, "count_window_number_sum"), (numbers, "proc_tumbling_number_sum"),
    (numbers, "proc_sliding_number_sum"), (numbers, "proc_session_number_sum"),
    (numbers, "connect_co_map"),
    (ticks, "parse_tick_lines"), (ticks, "tick_late_rows_audit"), (ticks, "tick_tumbling_word_count"),
    (ticks, "tick_late_reconciliation"), (ticks, "tick_tumbling_total"), (ticks, "tick_sliding_word_count"),
    (ticks, "tick_hourly_word_counts"), (ticks, "tick_session_word_count"),
    (ticks, "parse_stamped_lines"), (ticks, "stamped_tumbling_total"), (ticks, "stamped_sliding_total"),
    (ticks, "stamped_session_total"), (ticks, "tick_lateness_profile"),
    (lines, "proc_tumbling_line_count"), (lines, "proc_sliding_line_count"),
    (lines, "proc_session_line_count"), (lines, "count_window_per_line"),
    (lines, "feed_activity_sessions"),
    (broker, "decode_wire_messages"), (broker, "wire_offset_ranges"), (broker, "union_all_feeds"),
    (broker, "broker_word_count_db_upsert"), (broker, "broker_word_count_kv_upsert"),
    (state, "line_state_count"), (ticks, "tick_sessions_per_feed_hour"),
    (trends, "hourly_trending_words"), (enriched, "orders_with_latest_reading"),
    (orders, "province_order_spikes"), (broker, "broker_topic_lag"), (users, "user_session_funnel"),
    (broker, "word_count_table_history"),
    (outputs, "write_running_counts_csv"), (outputs, "rolling_upper_case_files"),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, data_root, folder_name, module, name):
    folder = os.path.join(data_root, folder_name)
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, folder), folder, sql)
