"""Words that gain from one hour to the next across the line feed and the broker topic."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.dedup import one_per_delivery
from kestrel.plans.broker import topic_lines
from kestrel.sources.tables import read_table

HOURLY_TRENDING_WORDS_SQL = """
WITH l AS (SELECT arrival_ts AS ts, line FROM (SELECT DISTINCT line_id, arrival_ts, line FROM text_lines)
           UNION ALL SELECT msg_ts, try(decode(msg_value)) AS line
           FROM (SELECT DISTINCT partition_id, msg_offset, msg_ts, msg_value FROM wire_messages WHERE topic = 'wordfeed')),
w AS (SELECT epoch_us(ts) // 3600000000 AS h, lower(nfc_normalize(unnest(regexp_split_to_array(line, '[ \\t\\r\\n,]+')))) AS word
      FROM l WHERE line IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT h, word, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT c.h, c.word, c.count, c.count - coalesce(b.count, 0) AS rise
      FROM c LEFT JOIN c AS b ON b.word = c.word AND b.h = c.h - 1)
SELECT make_timestamptz(h * 3600000000) AS hour_start,
       row_number() OVER (PARTITION BY h ORDER BY rise DESC, count DESC, word)::INTEGER AS rank, word, count, rise::BIGINT AS rise
FROM r WHERE rise > 0 QUALIFY rank <= 20
"""


@F.pandas_udf(T.StringType())
def composed(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Words in Unicode form NFC."""
    for batch in words:
        yield batch.map(lambda word: unicodedata.normalize("NFC", word))


def hourly_trending_words(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Per UTC hour, the ``top`` words by how much more often they occur than in the hour before.

    Words are counted as written first, so that only distinct ones are brought
    to one case and Unicode form. Each count then also speaks for the next hour.
    """
    text = one_per_delivery(read_table(spark, folder, "text_lines").select("line_id", "arrival_ts", "line"))
    lines = text.select(F.col("arrival_ts").alias("ts"), "line").unionByName(
        topic_lines(spark, folder).select(F.col("msg_ts").alias("ts"), "line"))
    written = (lines.where("ts is not null")
               .select(F.date_trunc("hour", "ts").alias("hour_start"), F.explode(F.split("line", r"[ \t\r\n,]+")).alias("word"))
               .where("word != ''").groupBy("hour_start", "word").count())
    counts = (written.withColumn("word", F.lower(composed("word"))).groupBy("hour_start", "word")
              .agg(F.sum("count").alias("count")))
    no, next_hour = F.lit(0).cast("long"), F.col("hour_start") + F.expr("interval 1 hour")
    compared = counts.select("word", F.inline(F.array(
        F.struct("hour_start", "count", no.alias("before")),
        F.struct(next_hour.alias("hour_start"), no.alias("count"), F.col("count").alias("before")))))
    rises = (compared.groupBy("hour_start", "word").agg(F.sum("count").alias("count"), F.sum("before").alias("before"))
             .withColumn("rise", F.col("count") - F.col("before")).where("rise > 0"))
    order = Window.partitionBy("hour_start").orderBy(F.desc("rise"), F.desc("count"), "word")
    return (rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("hour_start", "rank", "word", "count", "rise"))
