"""Running word counts move lines between tasks, not their words."""

import datetime as dt
import re

import pytest

from kestrel.plans import words
from kestrel.session import job_folder
from kestrel.sources.tables import TEXT_LINES_SCHEMA

#: Made-up lines: null, empty, spaces, copies, a null id, a word in every line.
LINES = [(i, text) for i, text in enumerate(["a b a", "", "a", None, "  a b", "   ", "error7 a", "a  c "] * 3, -4)] + [(2, "error7 a")] * 9 + [(None, "a b")]


def _feed(spark, lines):
    folder = job_folder(spark, "test-words")
    rows = [(i, "feed-00", dt.datetime(2031, 3, 2), text) for i, text in lines]
    spark.createDataFrame(rows, TEXT_LINES_SCHEMA).write.parquet(f"{folder}/text_lines.parquet")
    return folder


def _counts(lines, start=0, skip=None):
    seen, out = {}, []
    for i, line in sorted({(i, line) for i, line in lines if i is not None and line is not None}):
        stripped = line.rstrip(" ")
        for pos, word in enumerate([""] if line == "" else stripped.split(" ") if stripped else []):
            if not skip or not word.startswith(skip):
                seen[word] = seen.get(word, start) + 1
                out.append((i, pos, word, seen[word]))
    return out


@pytest.mark.parametrize("lines", [LINES, [(5, "a a")], [(5, None)], []], ids=["many", "one", "null", "none"])
def test_counts_in_any_number_of_buckets(spark, monkeypatch, lines):
    folder = _feed(spark, lines)
    for at_once in (2, 1000):
        monkeypatch.setattr(words, "LINES_AT_ONCE", at_once)
        for query, expected in ((words.word_count_fold_from_100, _counts(lines, 100)), (words.word_count_by_reduce, _counts(lines)),
                                (words.word_count_skip_error_words, _counts(lines, skip="error"))):
            assert sorted(map(tuple, query(spark, folder).collect())) == expected


def test_words_are_counted_where_their_lines_are(spark):
    counts = words.word_count_fold_from_100(spark, _feed(spark, LINES))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    # Lines move by id and by bucket. Of words, only one row for each word and bucket moves, by the word.
    assert re.search(r"hashpartitioning\(word#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(word#\d+, _scan_bucket", plan)
