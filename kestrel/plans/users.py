"""What users do within a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.sessions import session_aggregate
from kestrel.operators.step_patterns import step_columns, steps_reached
from kestrel.sources.tables import read_table

VISIT_GAP_US = 6 * 3_600_000_000
FUNNEL = ("view", "click", "purchase")

USER_SESSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 21600000000, true)::INT AS new FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM n),
v AS (SELECT *, min(ts) FILTER (WHERE event_type = 'view') OVER w AS viewed FROM s WINDOW w AS (PARTITION BY user_id, visit)),
c AS (SELECT *, min(ts) FILTER (WHERE event_type = 'click' AND ts > viewed) OVER w AS clicked FROM v WINDOW w AS (PARTITION BY user_id, visit))
SELECT user_id, make_timestamptz(epoch_us(min(ts))) AS session_start, make_timestamptz(epoch_us(max(ts)) + 21600000000) AS session_end,
       count(*)::BIGINT AS events, (count(*) FILTER (WHERE event_type = 'error'))::BIGINT AS errors,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS spent,
       CASE WHEN bool_or(event_type = 'purchase' AND ts > clicked) THEN 3 WHEN any_value(clicked) IS NOT NULL THEN 2
            WHEN any_value(viewed) IS NOT NULL THEN 1 ELSE 0 END AS steps
FROM c GROUP BY user_id, visit
"""


def user_session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit of a user: events, errors, money spent, and how far it got from view to click to purchase.

    A pause of more than six hours ends a visit. Events that are equal in every column count once.
    """
    events = (read_table(spark, folder, "events").distinct().where("user_id is not null")
              .withColumn("ts", F.col("ts").cast("timestamp")).withColumn("at", F.unix_micros("ts")))
    kind = F.col("event_type")
    spent = F.sum(F.when(kind == "purchase", F.coalesce("value", F.lit(0.0))).otherwise(0.0))
    return session_aggregate(
        events, ["user_id"], "ts", VISIT_GAP_US,
        {"events": ("count", F.lit(1)), "errors": ("count", F.when(kind == "error", 1)), "spent": (F.sum, spent),
         "steps": steps_reached(len(FUNNEL), "at")},
        within=step_columns([kind == step for step in FUNNEL], "at"))
