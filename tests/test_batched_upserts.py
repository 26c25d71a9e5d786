"""An older batch that is written again leaves the values of newer ones in place."""

import os
from glob import glob
from urllib.parse import quote

import duckdb

from kestrel.session import job_folder, local_path
from kestrel.sinks.upsert_table import UpsertTable
from kestrel.sinks.writers import merge_statement, write_hash

#: Totals that batches 1 to 5 write; each holds only words that changed.
BATCHES = {1: {"a": 1, "b": 1}, 3: {"a": 4, "c": 2}, 5: {"a": 9}}
WANT = {"a": 9, "b": 1, "c": 2}
ORDER = (1, 3, 5, 3, 1, 5)


class FieldFiles:
    """A stand-in key-value client with one file per field (made up for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def _path(self, key, field):
        return os.path.join(self.folder, quote(f"{key}={field}", safe="="))

    def hset(self, key, mapping):
        for field, value in mapping.items():
            with open(self._path(key, field), "w") as out:
                out.write(value)

    def hmget(self, key, fields):
        return [open(self._path(key, field)).read() if os.path.exists(self._path(key, field)) else None for field in fields]

    def close(self):
        pass


def test_hash_keeps_newer_values(spark):
    folder = local_path(job_folder(spark, "batched-hash"))
    for batch in ORDER:
        write_hash(spark.createDataFrame(list(BATCHES[batch].items()), "word string, n long"), "wc", "word", "n",
                   lambda: FieldFiles(folder), batch_id=batch)
    client = FieldFiles(folder)
    assert client.hmget("wc", list(WANT)) == [str(n) for n in WANT.values()]
    assert client.hmget("wc:batch", list(WANT)) == ["5", "1", "3"]


def test_merge_keeps_newer_values():
    db = duckdb.connect()
    db.execute("CREATE TABLE totals (word VARCHAR, counts BIGINT, batch_id BIGINT)")
    for batch in ORDER:
        rows = ", ".join(f"('{word}', {n}, {batch})" for word, n in BATCHES[batch].items())
        db.execute(f"CREATE OR REPLACE TABLE staged AS SELECT * FROM (VALUES {rows}) v(word, counts, batch_id)")
        db.execute(merge_statement("totals", "staged", "word", "counts", "batch_id"))
    assert dict(db.execute("SELECT word, counts FROM totals").fetchall()) == WANT


def test_mysql_compares_batches_before_it_sets_them():
    sql = merge_statement("totals", "staged", "word", "counts", "batch_id", mysql=True)
    assert sql == ("INSERT INTO totals (word, counts, batch_id) SELECT word, counts, batch_id FROM staged ON DUPLICATE KEY UPDATE "
                   "counts = IF(VALUES(batch_id) >= totals.batch_id, VALUES(counts), totals.counts), "
                   "batch_id = IF(VALUES(batch_id) >= totals.batch_id, VALUES(batch_id), totals.batch_id)")
    assert merge_statement("t", "s", "k", "v", mysql=True).endswith("ON DUPLICATE KEY UPDATE v = VALUES(v)")


def test_table_as_it_stood_after_any_batch(spark):
    table = UpsertTable(f"{job_folder(spark, 'batched-table')}/totals", ["word"])
    rows = [(batch, word, n) for batch, held in BATCHES.items() for word, n in held.items()]
    table.upsert_batches(spark.createDataFrame(rows, "batch_id long, word string, counts long"))
    table.upsert(spark.createDataFrame(list(BATCHES[3].items()), "word string, counts long"), 3)
    table.upsert_batches(spark.createDataFrame(rows[:2], "batch_id long, word string, counts long"))

    def after(batch):
        return {row.word: row.counts for row in table.read(spark, before_batch=batch + 1).collect()}

    assert {row.word: row.counts for row in table.read(spark).collect()} == WANT == after(5)
    assert after(1) == {"a": 1, "b": 1} and after(4) == {"a": 4, "b": 1, "c": 2}
    assert sorted(map(tuple, table.read_batches(spark).collect())) == sorted(rows)


def test_a_small_batch_is_one_file(spark, no_merged_partitions):
    table = UpsertTable(local_path(f"{job_folder(spark, 'batched-files')}/totals"), ["word"])
    rows = spark.range(600).selectExpr("id % 12 as batch_id", "cast(id as string) as word", "id as counts")
    table.upsert_batches(rows)
    assert len(glob(f"{table.path}/version=*/*.parquet")) == 12
    assert table.read_batches(spark).count() == 600
