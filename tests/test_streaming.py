"""Streaming jobs: resume after a stop, replays, batch/stream parity, restarts."""

import datetime as dt
import os

from kestrel.functions.tokens import explode_tokens
from kestrel.operators.scan import keyed_scan, running_count
from kestrel.session import job_folder, local_path
from kestrel.sinks.upsert_table import UpsertTable
from kestrel.sources.files import complete_lines
from kestrel.sources.tables import FILE_APPENDS_SCHEMA, TEXT_LINES_SCHEMA, read_feed_stream
from kestrel.streaming.counting import run_line_state_count, start_running_word_count
from kestrel.streaming.ingest import start_ingest
from kestrel.streaming.tail import tail_lines_stream
from kestrel.streaming.word_totals import read_word_totals, start_word_totals

T0 = dt.datetime(2031, 3, 2, 8, 0, 0)


def lines_frame(spark, rows):
    data = [(lid, "feed-00", T0 + dt.timedelta(seconds=lid), line) for lid, line in rows]
    return spark.createDataFrame(data, TEXT_LINES_SCHEMA)


def land(spark, folder, name, rows):
    lines_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def land_file(folder, name, rows):
    """Write one Parquet file named ``name`` holding feed rows."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = local_path(folder)
    os.makedirs(path, exist_ok=True)
    table = pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "feed": pa.array(["feed-00"] * len(rows), pa.string()),
        "arrival_ts": pa.array([T0 + dt.timedelta(seconds=r[0]) for r in rows], pa.timestamp("us", tz="UTC")),
        "line": pa.array([r[1] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(path, name))


def test_ingest_resumes_and_drops_copies(spark):
    work = job_folder(spark, "test-ingest")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    land_file(src, "text_lines-0.parquet", [(1, "a b"), (2, None), (1, "a b")])
    start_ingest(spark, src, table, ckpt).awaitTermination()
    land_file(src, "text_lines-1.parquet", [(2, None), (3, " c ")])
    start_ingest(spark, src, table, ckpt).awaitTermination()
    got = sorted((r.line_id, r.line) for r in spark.read.parquet(table).collect())
    assert got == [(1, "a b"), (2, None), (3, " c ")]


def test_word_totals_resume_and_replay(spark):
    work = job_folder(spark, "test-totals")
    src, totals, ckpt = f"{work}/src", f"{work}/totals", f"{work}/ckpt"
    land(spark, src, "run0", [(1, "a a b")])
    start_word_totals(read_feed_stream(spark, f"{src}/*", "text_lines"), totals, ckpt).awaitTermination()
    assert {r.word: r["count"] for r in read_word_totals(spark, totals).collect()} == {"a": 2, "b": 1}
    land(spark, src, "run1", [(2, "a"), (1, "a a b")])
    start_word_totals(read_feed_stream(spark, f"{src}/*", "text_lines"), totals, ckpt).awaitTermination()
    final = {r.word: r["count"] for r in read_word_totals(spark, totals).collect()}
    assert final == {"a": 3, "b": 1}
    # Replaying a micro-batch writes the same absolute totals again.
    table = UpsertTable(totals, ["word"])
    table.upsert(spark.createDataFrame([("a", 3)], "word string, count long"), 1)
    assert {r.word: r["count"] for r in read_word_totals(spark, totals).collect()} == final


def test_running_word_count_stream_matches_batch(spark):
    work = job_folder(spark, "test-running")
    src = f"{work}/src"
    batches = [[(1, "a b a"), (2, "b  c ")], [(3, ""), (2, "b  c "), (4, "error1 a")], [(5, "   "), (6, "a")]]
    for i, rows in enumerate(batches):
        land(spark, src, f"b{i}", rows)
    stream = read_feed_stream(spark, f"{src}/*", "text_lines", max_files_per_trigger=1)
    start_running_word_count(stream, f"{work}/out", f"{work}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select("line_id", "pos", "word", "count").collect())
    every = lines_frame(spark, [r for b in batches for r in b])
    batch = keyed_scan(explode_tokens(every.select("line_id", "line")), ["word"], ["line_id", "pos"],
                       [running_count("count")], width=2)
    assert got == sorted(tuple(r) for r in batch.select("line_id", "pos", "word", "count").collect())


def test_line_state_count_survives_poison(spark):
    work = job_folder(spark, "test-state")
    src = f"{work}/src"
    rows = [(1, "x"), (2, "y"), (3, "error"), (4, "x"), (5, "x "), (6, "x")]
    land(spark, src, "b0", rows)
    restarts = run_line_state_count(lambda: read_feed_stream(spark, f"{src}/*", "text_lines"),
                                    f"{work}/out", f"{work}/ckpt", delay_seconds=0.1)
    assert restarts == 1
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select("line_id", "line", "count").collect())
    assert got == [(1, "x", 1), (2, "y", 1), (4, "x", 2), (5, "x ", 1), (6, "x", 3)]
    assert os.listdir(local_path(f"{work}/ckpt/poison"))


def test_tail_stream_fixture_and_parity(spark):
    work = job_folder(spark, "test-tail")
    src = f"{work}/src"

    def appends(rows):
        return spark.createDataFrame([(f, n, T0, b) for f, n, b in rows], FILE_APPENDS_SCHEMA)

    first = [("0.txt", 0, "a\n".encode()), ("0.txt", 1, "省\n".encode()[:2]), ("0.txt", 2, "省\n".encode()[2:]),
             ("1.txt", 0, b"b\npar")]
    second = [("0.txt", 3, b"c\r\n"), ("1.txt", 1, b"t\n"), ("1.txt", 1, b"t\n")]
    appends(first).write.parquet(f"{src}/a0")

    def run():
        stream = read_feed_stream(spark, f"{src}/*", "file_appends")
        (tail_lines_stream(stream).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start().awaitTermination())

    run()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [("0.txt", 0, "a"), ("0.txt", 2, "省"), ("1.txt", 0, "b")]
    appends(second).write.parquet(f"{src}/a1")
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [("0.txt", 0, "a"), ("0.txt", 2, "省"), ("0.txt", 6, "c"), ("1.txt", 0, "b"), ("1.txt", 2, "part")]
    batch = sorted(tuple(r) for r in complete_lines(appends(first + second), width=1).collect())
    assert got == batch


def test_stateful_map_and_foreach_writer(spark):
    from pyspark.sql import types as T

    from kestrel.sinks.files import read_csv, start_csv_stream
    from kestrel.sinks.writers import PrefixedLineWriter, start_foreach_writer
    from kestrel.streaming.keyed_state import stateful_map_stream

    work = job_folder(spark, "test-stateful")
    src = f"{work}/src"
    land(spark, src, "b0", [(1, "x"), (2, "y"), (3, "x")])
    land(spark, src, "b1", [(4, "x"), (5, "y")])
    stream = read_feed_stream(spark, f"{src}/*", "text_lines", max_files_per_trigger=1).select("line_id", "line")

    def step(state, row):
        total = (state[0] if state else 0) + 1
        return (total,), (row.line_id, row.line, total)

    out_schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType()),
                               T.StructField("count", T.LongType())])
    counted = stateful_map_stream(stream, "line", ["line_id"],
                                  T.StructType([T.StructField("n", T.LongType())]), out_schema, step)
    start_csv_stream(counted.select("line", "count"), f"{work}/csv", f"{work}/ck1", available_now=True) \
        .awaitTermination()
    got = sorted(tuple(r) for r in read_csv(spark, f"{work}/csv", "line string, count long").collect())
    assert got == [("x", 1), ("x", 2), ("x", 3), ("y", 1), ("y", 2)]
    out = local_path(f"{work}/writers")
    start_foreach_writer(stream, lambda: PrefixedLineWriter(out), f"{work}/ck2", available_now=True) \
        .awaitTermination()
    texts = sorted(r.text.split(" > ", 1)[1] for r in spark.read.json(f"{out}/part-*.jsonl").collect())
    assert texts == ["x", "x", "x", "y", "y"]


def test_ingest_with_bounded_dedup_state(spark):
    work = job_folder(spark, "test-ingest-horizon")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    land_file(src, "text_lines-0.parquet", [(1, "a"), (2, "b"), (1, "a")])
    land_file(src, "text_lines-1.parquet", [(2, "b"), (3, "c")])
    start_ingest(spark, src, table, ckpt, max_files_per_trigger=1, dedup_horizon="1 hour").awaitTermination()
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]
