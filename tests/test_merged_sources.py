"""Growing files and the line feed in one resumable job."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kestrel.plans import files
from kestrel.session import job_folder
from kestrel.sources.tables import FILE_APPENDS_SCHEMA, TEXT_LINES_SCHEMA, read_feed_stream
from kestrel.streaming.merged_sources import read_lines, start_merged_lines, tail_files_union_socket, tail_growing_files

T0 = dt.datetime(2031, 3, 2, 8)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stop_append_resume_gives_each_line_once(spark):
    work = job_folder(spark, "test-merged")

    def land(name, appends, lines):
        spark.createDataFrame([(f, n, T0, b) for f, n, b in appends], FILE_APPENDS_SCHEMA).write.parquet(f"{work}/appends/{name}")
        spark.createDataFrame([(i, "feed-00", T0, t) for i, t in lines], TEXT_LINES_SCHEMA).write.parquet(f"{work}/feed/{name}")

    def run():
        start_merged_lines(read_feed_stream(spark, f"{work}/appends/*", "file_appends"),
                           read_feed_stream(spark, f"{work}/feed/*", "text_lines"), f"{work}/out").awaitTermination()
        return [tuple(r)[1:3] + (r.line,) if r.origin == "file" else (r.line_id, r.line)
                for r in sorted(read_lines(spark, f"{work}/out").collect(), key=repr)]

    character = "省\n".encode()
    # made-up lines: one cut inside a character, one left unfinished, a poison line
    land("a", [("0.txt", 0, b"a\n"), ("0.txt", 1, character[:2]), ("0.txt", 2, character[2:]), ("1.txt", 0, b"b\npar")],
         [(1, "x"), (1, "x"), (2, "error 7"), (3, None)])
    assert set(run()) == {("0.txt", 0, "a"), ("0.txt", 2, "省"), ("1.txt", 0, "b"), (1, "x")}
    land("b", [("0.txt", 3, b"c\r\n"), ("0.txt", 0, b"a\n"), ("1.txt", 1, b"t"), ("1.txt", 1, b"t"), ("1.txt", 2, b"")], [(1, "x"), (4, "")])
    run()
    land("c", [("1.txt", 3, b"\n\nend")], [(2, "error 7")])
    got = run()
    assert len(got) == len(set(got)) == 8
    assert set(got) == {("0.txt", 0, "a"), ("0.txt", 2, "省"), ("0.txt", 6, "c"), ("1.txt", 0, "b"), ("1.txt", 2, "part"), ("1.txt", 7, ""),
                        (1, "x"), (4, "")}
    assert rows(spark.read.parquet(f"{work}/out/poison").select("line_id", "line")) == [(2, "error 7")]
    land("d", [("0.txt", 9, b"lost\n")], [])
    with pytest.raises(StreamingQueryException, match="0.txt: 1 appends from 4 to 9"):
        run()


def test_a_batch_is_read_once_for_each_source(spark):
    work, seen = job_folder(spark, "test-merged"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        seen.add(1)
        return line

    # made-up lines: a null one, whose id is remembered, and one that comes twice
    spark.createDataFrame([("0.txt", 0, T0, b"a\n")], FILE_APPENDS_SCHEMA).write.parquet(f"{work}/appends")
    for name, lines in (("a", [(1, "x"), (1, "x"), (2, "error 7"), (3, None)]), ("b", [(3, "late"), (4, "y")])):
        spark.createDataFrame([(i, "feed-00", T0, t) for i, t in lines], TEXT_LINES_SCHEMA).write.parquet(f"{work}/feed/{name}")
        feed = read_feed_stream(spark, f"{work}/feed/*", "text_lines").withColumn("line", counted("line"))
        start_merged_lines(read_feed_stream(spark, f"{work}/appends", "file_appends"), feed, f"{work}/out").awaitTermination()
    assert seen.value == 2 * (4 + 2)
    assert {(r.line_id, r.line) for r in read_lines(spark, f"{work}/out").collect()} == {(None, "a"), (1, "x"), (4, "y")}


def test_tables_give_the_rows_of_a_batch_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert rows(tail_growing_files(spark, folder)) == rows(files.tail_growing_files(spark, folder))
    assert rows(tail_files_union_socket(spark, folder)) == rows(files.merged_lines(spark, folder))
