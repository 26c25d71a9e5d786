"""Word jobs over the line feed: tokens, running counts, totals, upper case.

Running counts are one output per word occurrence, ordered by
(line_id, pos): the keyed count a streaming word count emits record by
record. They run on the bucketed scan, so the most frequent word is spread
over many tasks. Totals are a plain aggregate with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.tokens import explode_tokens
from kestrel.operators.dedup import one_per_delivery
from kestrel.operators.running import final_aggregate
from kestrel.operators.scan import BUCKET, choose_buckets, deal_by_bucket, keyed_scan, running_count, running_sum
from kestrel.sources.tables import read_table

ERROR_PREFIX = "error"
#: Most lines whose words one task puts in order.
LINES_AT_ONCE = 30_000

# Tokens of each distinct line: split at single spaces, trailing empty tokens
# dropped, an empty line one empty token, a line of only spaces none.
TOKENS_SQL = """
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines WHERE line IS NOT NULL),
arr AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
FROM arr, range(1, len(toks) + 1) AS r(i)
"""

TOKENIZE_LINES_SQL = TOKENS_SQL

WORD_COUNT_TOTALS_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) GROUP BY word
"""

SOCKET_WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM ({TOKENS_SQL})
"""

WORD_COUNT_BY_REDUCE_SQL = SOCKET_WORD_COUNT_RUNNING_SQL

WORD_COUNT_FOLD_FROM_100_SQL = f"""
SELECT line_id, pos, word,
       (100 + count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
FROM ({TOKENS_SQL})
"""

WORD_COUNT_SKIP_ERROR_WORDS_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM ({TOKENS_SQL}) WHERE NOT starts_with(word, 'error')
"""

UPPER_CASE_LINES_SQL = """
SELECT DISTINCT line_id, upper(line) AS line_upper FROM text_lines
"""


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered line of the feed: line_id and line."""
    return one_per_delivery(read_table(spark, folder, "text_lines").select("line_id", "line"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each distinct line: line_id, pos, word."""
    return explode_tokens(distinct_lines(spark, folder))


def word_totals(tokens: DataFrame) -> DataFrame:
    """Final count per word (``word``, ``count``) of a token table."""
    return final_aggregate(tokens, ["word"], [running_count("count")])


def word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final count per distinct token over the whole feed."""
    return word_totals(tokenize_lines(spark, folder))


def _raw_tokens(spark: SparkSession, folder: str) -> tuple[DataFrame, object]:
    raw = read_table(spark, folder, "text_lines")
    width = choose_buckets(raw, "line_id", LINES_AT_ONCE)
    # Copies are dropped before tokenizing: the distinct removes them map-side,
    # so even a record delivered a huge number of times never piles up in one task.
    lines = one_per_delivery(raw.select("line_id", "line"))
    return explode_tokens(deal_by_bucket(lines, "line_id", width), keep=("line_id", BUCKET)), width


def running_word_counts(tokens: DataFrame, width, seed: int | None = None, dedup: bool = False) -> DataFrame:
    """Per token occurrence, the word's occurrences so far (plus ``seed``).

    ``tokens`` must hold each (line_id, pos) once unless ``dedup`` is set, in
    which case the scan drops exact copies. Tokens of lines that were dealt by
    bucket are counted where they are.
    """
    # Both parts of the scan need line_id if it is what they count, so they read one shuffle of the lines.
    count = running_count("count", seed=seed, of="line_id")
    return keyed_scan(tokens, ["word"], ["line_id", "pos"], [count], width, dedup=dedup, dealt=BUCKET in tokens.columns)


def socket_word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word, one output per word occurrence."""
    tokens, width = _raw_tokens(spark, folder)
    return running_word_counts(tokens, width).select("line_id", "pos", "word", "count")


def word_count_skip_error_words(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count after dropping words that start with ``error``.

    The filter runs on the exploded tokens, before the keyed shuffle.
    """
    tokens, width = _raw_tokens(spark, folder)
    kept = tokens.filter(~F.col("word").startswith(ERROR_PREFIX))
    return running_word_counts(kept, width).select("line_id", "pos", "word", "count")


def word_count_fold_from_100(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count folded from 100: a word's first row has 101."""
    tokens, width = _raw_tokens(spark, folder)
    return running_word_counts(tokens, width, seed=100).select("line_id", "pos", "word", "count")


def word_count_by_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count as a pairwise reduce of (word, 1) records.

    The reduce adds counts; addition is associative, so each bucket of a
    word is reduced on its own and the buckets' results are chained.
    """
    tokens, width = _raw_tokens(spark, folder)
    ones = tokens.withColumn("one", F.lit(1).cast("long"))
    out = keyed_scan(ones, ["word"], ["line_id", "pos"], [running_sum("one", "count")], width, dedup=False, dealt=True)
    return out.select("line_id", "pos", "word", F.col("count").cast("long").alias("count"))


def upper_case_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line in full Unicode upper case (``ß`` becomes ``SS``)."""
    return distinct_lines(spark, folder).select("line_id", F.upper("line").alias("line_upper"))
