"""Counts of a feed in any cut and order of arrivals equal those of the whole feed."""

import random
import re
from glob import glob

import pytest

from kestrel.functions.tokens import explode_tokens
from kestrel.plans import words
from kestrel.session import job_folder, local_path
from kestrel.streaming import late_counts
from kestrel.streaming.late_counts import LateCounts, socket_word_count_running, start_late_counts
from tests.oracle import assert_same

#: Made-up lines: null, empty, spaces, copies, negative ids.
LINES = [(i, text) for i, text in enumerate(["a b a", "", "a", None, "  a b", "   ", "b b b", "c", "a  c "] * 4, -6)]


def _counts(lines):
    seen, out = {}, set()
    for i, line in sorted(set(lines), key=lambda row: row[0]):
        stripped = (line or "").rstrip(" ")
        for pos, word in enumerate([""] if line == "" else stripped.split(" ") if stripped else []):
            seen[word] = seen.get(word, 0) + 1
            out.add((i, pos, word, seen[word]))
    return out


def _add(spark, table, rows, batch_id):
    table.add(explode_tokens(spark.createDataFrame(rows, "line_id long, line string")), batch_id)


@pytest.mark.parametrize("seed", [0, 1])
def test_any_cut_and_order_gives_the_same_counts(spark, seed):
    rng = random.Random(seed)
    rows = [*LINES, *rng.sample(LINES, 9)]
    rng.shuffle(rows)
    batches = [rows[i::4] + rows[:3] for i in range(4)]
    table = LateCounts(job_folder(spark, "late"), width=7)
    for number, batch in enumerate(batches):
        _add(spark, table, batch, number)
        got = {tuple(row) for row in table.read(spark).collect()}
        assert got == _counts([row for part in batches[:number + 1] for row in part])
    _add(spark, table, batches[3], 3)  # the same batch after a failure
    _add(spark, table, batches[1], 4)  # an older one delivered again
    assert [tuple(row) for row in table.read(spark).orderBy("line_id", "pos").collect()] == sorted(_counts(rows))
    totals = {}
    for _, _, word, count in _counts(rows):
        totals[word] = max(count, totals.get(word, 0))
    assert {row.word: row["count"] for row in table.read_totals(spark).collect()} == totals


def test_a_batch_without_words_and_an_unfinished_one_change_nothing(spark):
    table = LateCounts(job_folder(spark, "late"), width=5)
    assert table.read(spark).collect() == []
    _add(spark, table, [(1, None), (2, "  ")], 0)
    assert table.read(spark).collect() == []
    _add(spark, table, LINES, 1)
    # Rows and totals of a batch that failed before it listed its ranges.
    spark.createDataFrame([(0, 0, "a", 99)], "line_id long, pos int, word string, count long").write.parquet(f"{table.path}/rows/batch=2/range=0")
    assert {tuple(row) for row in table.read(spark).collect()} == _counts(LINES)
    _add(spark, table, [(500, "a")], 2)
    assert {tuple(row) for row in table.read(spark).collect()} == _counts([*LINES, (500, "a")])


def test_a_range_is_one_file_per_batch(spark, no_merged_partitions):
    table = LateCounts(local_path(job_folder(spark, "late")), width=100)
    for number in (0, 1):
        _add(spark, table, [(i, "a b") for i in range(number, 300, 2)], number)
        assert len(glob(f"{table.path}/rows/batch={number}/range=*/*.parquet")) == 3
    assert {row["count"] for row in table.read(spark).where("word = 'a'").collect()} == set(range(1, 301))


def test_rows_and_totals_written_again_are_not_read(spark):
    table = LateCounts(job_folder(spark, "late"), width=10)
    for number in range(3):
        _add(spark, table, [(i, "a b") for i in range(number, 20, 3)], number)
    _add(spark, table, [(3, "a b"), (25, "a")], 3)  # a copy leaves its range as it is
    files = table.read(spark).inputFiles()
    assert {re.search("rows/(.*)/", file)[1] for file in files if "/rows/" in file} == {"batch=2/range=0", "batch=2/range=1", "batch=3/range=2"}
    assert {re.search("totals/(.*)/", file)[1] for file in files if "/totals/" in file} == {"batch=2", "batch=3"}
    assert {tuple(row) for row in table.read(spark).collect()} == _counts([*[(i, "a b") for i in range(20)], (25, "a")])


def test_more_ranges_than_are_named_give_the_same_counts(spark, monkeypatch):
    monkeypatch.setattr(late_counts, "MOST_NAMED", 1)
    table = LateCounts(job_folder(spark, "late"), width=7)
    for number in range(2):
        _add(spark, table, LINES[number::2], number)
    assert {tuple(row) for row in table.read(spark).collect()} == _counts(LINES)


def test_a_stopped_stream_resumes_with_late_lines(spark):
    work = job_folder(spark, "late")
    table = LateCounts(f"{work}/counts", width=4)
    for part in (LINES[::2], LINES[1::2]):
        spark.createDataFrame(part, "line_id long, line string").write.mode("append").parquet(f"{work}/input")
        stream = spark.readStream.schema("line_id long, line string").parquet(f"{work}/input")
        start_late_counts(stream, table, f"{work}/checkpoint").awaitTermination()
    assert {tuple(row) for row in table.read(spark).collect()} == _counts(LINES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_read_as_a_stream(spark, data_root, folder):
    assert_same(socket_word_count_running(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", words.SOCKET_WORD_COUNT_RUNNING_SQL)
