"""The last few values of a key before each row, with no key in a single task.

Rows are cut into buckets by ranges of the first order column. A bucket starts
from the last values of the buckets before it, of which each passes on no more
than are remembered, so a hot key is worked on in all its buckets at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import BUCKET, BucketSpec, bucket_of


def recent_values(df: DataFrame, keys: list[str], order: list[str], value: str, count: int, width: int | BucketSpec,
                  name: str = "recent") -> DataFrame:
    """Add array ``name``: the ``count`` values of the key's rows before this one, or all if fewer, oldest first.

    ``order`` must be unique within a key; its first column must be integral
    (it defines the buckets of ``width``), and rows without it are left out. A null
    key is a key of its own, and a null value is remembered like any other.
    """
    rows = df.where(F.col(order[0]).isNotNull()).select(
        F.struct(*keys, F.lit(0).alias("_")).alias("_key"), bucket_of(order[0], width).alias(BUCKET),
        F.struct(F.struct(*order).alias("at"), F.col(value).alias("value")).alias("_own"), F.struct(*df.columns).alias("_row"))
    bucket = Window.partitionBy("_key", BUCKET)
    last = (rows.withColumn("_back", F.row_number().over(bucket.orderBy(F.desc("_own.at")))).where(F.col("_back") <= count)
            .groupBy("_key", BUCKET).agg(F.sort_array(F.collect_list("_own")).alias("_last")))
    # Every bucket listed holds a row, so those just before a bucket hold all that it needs.
    before = Window.partitionBy("_key").orderBy(BUCKET).rowsBetween(-count, -1)
    earlier = F.reverse(F.flatten(F.collect_list("_last").over(before)))
    carried = last.select("_key", BUCKET, earlier.alias("_old")).select("_key", BUCKET, F.explode(F.slice("_old", 1, count)).alias("_own"))
    remembered = F.collect_list("_own").over(bucket.orderBy("_own.at").rowsBetween(-count, -1))
    return (rows.unionByName(carried, allowMissingColumns=True).withColumn(name, F.transform(remembered, lambda own: own["value"]))
            .where(F.col("_row").isNotNull()).select("_row.*", name))
