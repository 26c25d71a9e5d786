"""Growing-file jobs against a brute-force reading of the appends, and sinks."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.plans import files, outputs
from kestrel.session import job_folder, local_path
from kestrel.sinks.files import read_csv, write_csv_new
from kestrel.sinks.writers import write_hash


def brute_lines(folder):
    pdf = pd.read_parquet(os.path.join(folder, "file_appends.parquet")).drop_duplicates(["file_name", "append_no"])
    lines, offsets = Counter(), {}
    for name, group in pdf.sort_values("append_no").groupby("file_name"):
        data = b"".join(bytes(c) for c in group["chunk"])
        pos = 0
        while (end := data.find(b"\n", pos)) >= 0:
            line = data[pos:end]
            lines[(name, pos, (line[:-1] if line.endswith(b"\r") else line).decode("utf-8"))] += 1
            pos = end + 1
        offsets[name] = (len(group), len(data), data.count(b"\n"), pos, len(data) - pos)
    return lines, offsets


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_tail_jobs_match_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines, offsets = brute_lines(folder)
    got = Counter(tuple(r) for r in files.tail_growing_files(spark, folder).collect())
    assert got == lines
    got = {r[0]: tuple(r[1:]) for r in files.tail_file_offsets(spark, folder).collect()}
    assert got == offsets


def test_union_sources_is_sum_of_sources(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from kestrel.functions.tokens import explode_tokens
    from kestrel.plans.broker import topic_lines
    from kestrel.plans.words import distinct_lines, word_totals

    parts = [distinct_lines(spark, folder).select("line"), topic_lines(spark, folder).select("line"),
             files.tail_growing_files(spark, folder).select("line")]
    expected = Counter()
    for part in parts:
        for r in word_totals(explode_tokens(part, keep=())).collect():
            expected[r.word] += r["count"]
    got = {r.word: r["count"] for r in files.union_sources_word_count(spark, folder).collect()}
    assert got == dict(expected)
    union = files.merged_lines(spark, folder)
    assert union.filter((F.col("origin") == "socket") & F.col("text").startswith("error")).count() == 0


def test_csv_refuses_existing_folder(spark):
    target = f"{job_folder(spark, 'test-csv')}/out"
    df = spark.createDataFrame([(word, 1) for word in ("a", "", " b ", "\\N", "x\ny", 'say "hi"', "back\\", '\\"', "#c", "null", "\t")],
                               "word string, count long")
    write_csv_new(df, target)
    with pytest.raises(Exception):
        write_csv_new(df, target)
    assert sorted(tuple(r) for r in read_csv(spark, target, "word string, count long").collect()) == \
        sorted(tuple(r) for r in df.collect())


def test_partition_writer_hands_every_row_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = outputs.partition_writer_sink(spark, folder, writers=3)
    rows = out.collect()
    assert {r.writer_index for r in rows} <= {0, 1, 2}
    assert all(r.text.startswith(f"{r.writer_index} > ") for r in rows)
    expected = Counter(r.line for r in outputs.non_null_lines(spark, folder).collect())
    assert Counter(r.text.split(" > ", 1)[1] for r in rows) == expected


class FileHash:
    """A stand-in key-value client that appends each write to a file (made up for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def hset(self, key, mapping):
        import json
        import uuid

        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as fh:
            json.dump({"key": key, "mapping": mapping}, fh)

    def close(self):
        pass


def test_hash_sink_sets_each_field(spark):
    import json

    folder = local_path(job_folder(spark, "test-hash"))
    df = spark.createDataFrame([(f"w{i}", i) for i in range(50)], "word string, n long").repartition(4)
    write_hash(df, "wc", "word", "n", lambda: FileHash(folder), batch_size=7)
    write_hash(df, "wc", "word", "n", lambda: FileHash(folder), batch_size=7)
    merged = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            doc = json.load(fh)
        assert doc["key"] == "wc"
        merged.update(doc["mapping"])
    assert merged == {f"w{i}": str(i) for i in range(50)}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_rejects_and_rows_partition_deliveries(spark, data_root, folder_name):
    from kestrel.plans.quality import PARSERS, feed_rejects_by_reason
    from kestrel.sources.tables import read_table

    folder = os.path.join(data_root, folder_name)
    report = {(r.feed, r.reason): (r.lines, r.deliveries) for r in feed_rejects_by_reason(spark, folder).collect()}
    for feed, parse in PARSERS.items():
        raw = read_table(spark, folder, feed)
        parsed = parse(raw)
        valid = {r.line_id for r in parsed.rows.select("line_id").collect()}
        rejected = {r.line_id for r in parsed.rejects.select("line_id").collect()}
        assert not valid & rejected
        assert valid | rejected == {r.line_id for r in raw.select("line_id").distinct().collect()}
        mine = {k[1]: v for k, v in report.items() if k[0] == feed}
        assert sum(v[0] for v in mine.values()) == len(rejected)
        assert all(v[1] == len(valid | rejected) for v in mine.values())


def test_rolling_files_split_by_record_count(spark):
    import glob

    from kestrel.sinks.files import read_bucketed_text, start_rolling_text, write_text_new
    from kestrel.sources.tables import read_feed_stream
    from tests.test_streaming import land

    work = job_folder(spark, "test-rolling")
    land(spark, f"{work}/src", "b0", [(i, f"line {i}") for i in range(5)])
    stream = read_feed_stream(spark, f"{work}/src/*", "text_lines").select(
        F.upper("line").alias("value"), F.lit("2031-03-02--08").alias("bucket"))
    start_rolling_text(stream.coalesce(1), f"{work}/out", f"{work}/ck", max_records_per_file=2,
                       available_now=True).awaitTermination()
    files_ = glob.glob(os.path.join(local_path(f"{work}/out"), "bucket=2031-03-02--08", "part-*"))
    assert len(files_) == 3
    assert sorted(r.line for r in read_bucketed_text(spark, f"{work}/out").collect()) == \
        [f"LINE {i}" for i in range(5)]
    write_text_new(stream.sparkSession.createDataFrame([("a",)], "value string"), f"{work}/text")
    with pytest.raises(Exception):
        write_text_new(stream.sparkSession.createDataFrame([("a",)], "value string"), f"{work}/text")


def test_merge_statement_replaces_by_key():
    from kestrel.sinks.writers import merge_statement

    sql = merge_statement("t_wordcount", "t_stage", "word", "counts")
    assert sql.startswith("MERGE INTO t_wordcount t USING t_stage s ON t.word = s.word")
    assert "UPDATE SET counts = s.counts" in sql and "INSERT (word, counts)" in sql


def test_parsed_orders_land_as_tables(spark, data_root):
    from kestrel.plans.orders import parse_orders
    from kestrel.sources.tables import read_table

    folder = os.path.join(data_root, "odd")
    parsed = parse_orders(read_table(spark, folder, "order_lines"))
    work = job_folder(spark, "test-parsed")
    parsed.write(f"{work}/orders", f"{work}/rejects")
    rows = spark.read.parquet(f"{work}/orders")
    rejects = spark.read.parquet(f"{work}/rejects")
    assert rows.count() == parsed.rows.count() and rejects.count() == parsed.rejects.count()
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"null line", "fewer than 3 fields", "money is not a number"} and reasons
    assert rejects.columns == ["line_id", "line", "reason"]
    with pytest.raises(Exception):
        parsed.write(f"{work}/orders", f"{work}/rejects")
