"""Laws that tie jobs together, checked on the small and the odd tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.plans import lines, numbers, orders, ticks, words

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_last_running_count_is_the_total(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    running = words.socket_word_count_running(spark, folder)
    last = running.withColumn("r", F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("line_id"), F.desc("pos")))).filter("r = 1")
    got = {r.word: r["count"] for r in last.collect()}
    assert got == {r.word: r["count"] for r in words.word_count_totals(spark, folder).collect()}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_best_order_final_is_last_running_pick(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    final = {r.province: (r.max_line_id, r.min_line_id)
             for r in orders.province_best_order_final(spark, folder).collect()}
    hi = orders.province_max_by_running(spark, folder)
    lo = orders.province_min_by_running(spark, folder)
    w = Window.partitionBy("province").orderBy(F.desc("line_id"))
    last_hi = {r.province: r.best_line_id for r in hi.withColumn("r", F.row_number().over(w)).filter("r = 1").collect()}
    last_lo = {r.province: r.best_line_id for r in lo.withColumn("r", F.row_number().over(w)).filter("r = 1").collect()}
    assert final == {p: (last_hi[p], last_lo[p]) for p in final}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_sliding_windows_count_every_row_twice(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    total = numbers.numbers(spark, folder).agg(F.sum("n")).first()[0] or 0
    assert (numbers.proc_sliding_number_sum(spark, folder).agg(F.sum("total")).first()[0] or 0) == 2 * total
    rows = lines.non_null_lines(spark, folder).count()
    assert (lines.proc_sliding_line_count(spark, folder).agg(F.sum("count")).first()[0] or 0) == 2 * rows


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_kept_ticks_match_tumbling_counts(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    audit = ticks.tick_late_rows_audit(spark, folder).filter(~F.col("is_late"))
    kept = {(r.word, r.window_start): r["count"] for r in audit.groupBy("word", "window_start").count().collect()}
    counts = {(r.word, r.window_start): r["count"] for r in ticks.tick_tumbling_word_count(spark, folder).collect()}
    assert kept == counts
    recon = {(r.word, r.window_start): r.rows_kept for r in ticks.tick_late_reconciliation(spark, folder).collect()
             if r.rows_kept > 0}
    assert recon == counts
    sessions = ticks.tick_session_word_count(spark, folder).agg(F.sum("count")).first()[0]
    assert sessions == ticks.parse_tick_lines(spark, folder).count()
