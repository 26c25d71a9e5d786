"""The broker totals stream, fed by captured records, matches the batch jobs."""

import os

from kestrel.plans import broker
from kestrel.plans.broker import broker_word_count_db_upsert, topic_word_totals
from kestrel.session import job_folder
from kestrel.sinks.upsert_table import UpsertTable
from kestrel.sources.tables import read_table
from kestrel.streaming import broker_counts
from kestrel.streaming.broker_counts import start_broker_word_count, table_sink
from tests.oracle import assert_same


def test_stream_upsert_over_store_matches_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    work = job_folder(spark, "test-broker")
    target = f"{work}/table"
    UpsertTable(target, ["word"]).seed(read_table(spark, folder, "count_store").select("word", "counts"))
    records = (spark.readStream.schema(read_table(spark, folder, "wire_messages").schema)
               .option("pathGlobFilter", "wire_messages.parquet").option("maxFilesPerTrigger", "1").parquet(folder))
    start_broker_word_count(records, "wordfeed", f"{work}/ckpt", table_sink(target),
                            available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in UpsertTable(target, ["word"]).read(spark).collect())
    assert got == sorted(tuple(r) for r in broker_word_count_db_upsert(spark, folder).collect())
    assert topic_word_totals(spark, folder).count() <= len(got)


def test_a_run_over_captured_records_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(broker_counts.broker_word_count_db_upsert(spark, folder), folder, broker.BROKER_WORD_COUNT_DB_UPSERT_SQL)
