"""Streams read a table that is a folder of part files as they read a single file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans.outputs import rolling_upper_case_files
from kestrel.session import job_folder
from kestrel.sources.tables import SCHEMAS, read_table_stream, table_path
from kestrel.streaming import broker_counts, event_windows, ingest, late_counts, merged_sources

START = dt.datetime(2031, 3, 2, 8)
#: Made-up lines; the last one is delivered twice.
LINES = [(1, "lamp", START, "a b"), (2, "lamp", START, None), (3, "mast", START, "error a"), (4, "mast", START, "ß b"), (4, "mast", START, "ß b")]
TABLES = {
    "text_lines": LINES,
    "number_lines": [(i, START, str(i)) for i in range(1, 5)],
    "tick_lines": [(1, START, "1000,a"), (2, START, "2000,a"), (3, START, "60000,b")],
    "file_appends": [("x.txt", 0, START, b"one\ntw"), ("x.txt", 1, START, b"o\nthr"), ("y.txt", 0, START, b"four\n")],
    "wire_messages": [("wordfeed", 0, offset, None, b"a b", START, 0) for offset in (5, 6, 6)],
    "count_store": [("a", 9, START), ("z", 7, START)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = job_folder(spark, "folder-tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(3).write.parquet(table_path(path, name))
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_new_files_in_and_beside_the_folder_are_read_once(spark):
    work = job_folder(spark, "folder-tables-grow")
    for number, target in enumerate(["text_lines.parquet", "text_lines.parquet", "text_lines-more.parquet"]):
        spark.createDataFrame([(number, "lamp", START, "a")], SCHEMAS["text_lines"]).write.mode("append").parquet(f"{work}/in/{target}")
        (read_table_stream(spark, f"{work}/in", "text_lines").writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())
        assert [row.line_id for row in spark.read.parquet(f"{work}/out").orderBy("line_id").collect()] == list(range(number + 1))


def test_ingest(spark, folder):
    landed = ingest.ingest_text_lines(spark, folder)
    assert _rows(landed.select("line_id", "line")) == [(1, "a b"), (2, None), (3, "error a"), (4, "ß b")]


def test_word_counts(spark, folder):
    assert _rows(late_counts.socket_word_count_running(spark, folder)) == [
        (1, 0, "a", 1), (1, 1, "b", 1), (3, 0, "error", 1), (3, 1, "a", 2), (4, 0, "ß", 1), (4, 1, "b", 2)]
    assert _rows(broker_counts.broker_word_count_db_upsert(spark, folder)) == [("a", 2), ("b", 2), ("z", 7)]


def test_live_clock_windows(spark, folder):
    windows = event_windows.proc_windows_live_clock(spark, folder)
    assert _rows(windows.groupBy("feed", "key").agg(F.sum("value"))) == [
        ("number_lines", None, 10), ("text_lines", "a b", 1), ("text_lines", "error a", 1), ("text_lines", "ß b", 1)]


def test_rolling_files(spark, folder):
    assert _rows(rolling_upper_case_files(spark, folder)) == [("2031-03-02--08", line) for line in ("A B", "ERROR A", "SS B")]


def test_growing_files_and_feed(spark, folder):
    assert _rows(merged_sources.tail_files_union_socket(spark, folder)) == [
        ("file", "x.txt => one"), ("file", "x.txt => two"), ("file", "y.txt => four"), ("socket", "a b"), ("socket", "ß b")]


def test_growing_files(spark, folder):
    assert _rows(merged_sources.tail_growing_files(spark, folder)) == [("x.txt", 0, "one"), ("x.txt", 4, "two"), ("y.txt", 0, "four")]


def test_watermarked_sessions(spark, folder):
    """The session of the newest tick is still open."""
    sessions = event_windows.tick_session_word_count_watermarked(spark, folder)
    assert _rows(sessions.select("word", F.unix_timestamp("session_start"), F.unix_timestamp("session_end"), "count")) == [("a", 1, 7, 2)]
