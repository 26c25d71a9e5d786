"""Deliveries land once, and their memory stays small, whatever comes again and when."""

import random

from kestrel.session import job_folder
from kestrel.streaming.deliveries import SeenIds, start_landing


def test_copies_in_later_runs_are_dropped(spark):
    """Made-up deliveries with gaps, negative ids, copies within and across batches, and rows without an id."""
    rng = random.Random(6)
    ids = [i for i in range(-40, 400) if i % 37]
    work = job_folder(spark, "deliveries")
    seen = SeenIds(f"{work}/seen", width=64)
    rng.shuffle(ids)
    batches = [ids[:150], ids[100:300] + ids[100:120], ids[300:] + ids[:50], ids[:200]]
    for batch in batches:
        rows = [(i, f"line {i}") for i in batch] + [(None, "lost")]
        spark.createDataFrame(rows, "line_id long, line string").repartition(2).write.mode("append").parquet(f"{work}/input")
        stream = spark.readStream.schema("line_id long, line string").parquet(f"{work}/input")
        start_landing(stream, f"{work}/landed", seen, f"{work}/checkpoint").awaitTermination()
    landed = spark.read.parquet(f"{work}/landed").select("line_id", "line").collect()
    assert sorted(map(tuple, landed)) == [(i, f"line {i}") for i in sorted(ids)]
    spans = [span for row in seen.spans(spark).collect() for span in row.spans]
    assert len(spans) < 30 and sum(span.last - span.first + 1 for span in spans) == len(ids)


def test_a_batch_that_runs_again_lands_the_same(spark):
    seen = SeenIds(f"{job_folder(spark, 'deliveries')}/seen", width=8)

    def take(ids, batch):
        rows = spark.createDataFrame([(i,) for i in ids], "line_id long")
        new = sorted(row.line_id for row in seen.unseen(rows, batch).collect())
        seen.remember(rows, batch)
        return new

    assert take([1, 2, 3, 20], 0) == [1, 2, 3, 20]
    assert take([3, 4, 20, 21], 1) == [4, 21] == take([3, 4, 20, 21], 1)
    assert take([1, 4, 21], 2) == []
