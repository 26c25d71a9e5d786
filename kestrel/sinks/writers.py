"""Handing rows to user code on executors: per-partition writers, key-value
hashes and JDBC upserts.

A writer is opened once per partition, receives each row of the partition
and is closed; nothing is collected to the driver. Writes that can be
retried (a lost executor re-runs its task) are made idempotent: files are
committed under a name fixed by the partition, key-value writes set
absolute values, and JDBC writes upsert by key.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import Callable, Iterable, Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class PartitionWriter(Protocol):
    def open(self, partition_id: int, epoch_id: int | None = None) -> None: ...
    def process(self, row: Row) -> None: ...
    def close(self, error: BaseException | None) -> None: ...


def write_partitions(df: DataFrame, make_writer: Callable[[], PartitionWriter],
                     partitions: int | None = None) -> None:
    """Run one writer per partition of ``df`` (repartitioned to ``partitions``)."""
    data = df.repartition(partitions) if partitions else df

    def run(rows: Iterable[Row]) -> None:
        writer = make_writer()
        writer.open(TaskContext.get().partitionId())
        error = None
        try:
            for row in rows:
                writer.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    data.foreachPartition(run)


class PrefixedLineWriter:
    """Records ``"<partition> > <text>"`` for each row into one file per partition.

    The file is written under a unique name and renamed to ``part-<i>.jsonl``
    (``part-<epoch>-<i>.jsonl`` in a stream) on success, so a retried task or
    a replayed micro-batch replaces, never duplicates, its output.
    """

    def __init__(self, folder: str, column: str = "line"):
        self.folder = folder
        self.column = column

    def open(self, partition_id: int, epoch_id: int | None = None) -> None:
        self.partition_id = partition_id
        self.final = f"part-{partition_id:05d}.jsonl" if epoch_id is None else \
            f"part-{epoch_id:08d}-{partition_id:05d}.jsonl"
        os.makedirs(self.folder, exist_ok=True)
        self.tmp = os.path.join(self.folder, f".part-{partition_id:05d}-{uuid.uuid4().hex}.tmp")
        self.out = open(self.tmp, "w", encoding="utf-8")

    def process(self, row: Row) -> None:
        text = f"{self.partition_id} > {row[self.column]}"
        self.out.write(json.dumps({"writer_index": self.partition_id, "text": text}, ensure_ascii=False) + "\n")

    def close(self, error: BaseException | None) -> None:
        self.out.close()
        if error is None:
            os.replace(self.tmp, os.path.join(self.folder, self.final))


class HashClient(Protocol):
    """The part of a key-value store client the hash sink needs."""

    def hset(self, key: str, mapping: dict[str, str]) -> None: ...
    def hmget(self, key: str, fields: list[str]) -> list[str | None]: ...
    def close(self) -> None: ...


def write_hash(df: DataFrame, hash_key: str, field: str, value: str,
               make_client: Callable[[], HashClient], batch_size: int = 1000, batch_id: int | None = None) -> None:
    """Set ``field -> value`` of every row in hash ``hash_key``, pipelined per partition.

    Rows must already be one per field (the latest value); values are
    absolute, so repeating a write changes nothing. With ``batch_id``, the hash
    ``<hash_key>:batch`` holds the batch that wrote each field last, and an older
    batch that is written again leaves newer values in place.
    """
    batches = f"{hash_key}:batch"

    def send(client: HashClient, values: dict[str, str]) -> None:
        if batch_id is not None:
            known = client.hmget(batches, list(values))
            values = {name: value for (name, value), last in zip(values.items(), known, strict=True)
                      if last is None or int(last) <= batch_id}
        if values:
            client.hset(hash_key, values)
            if batch_id is not None:
                client.hset(batches, dict.fromkeys(values, str(batch_id)))

    def run(rows: Iterable[Row]) -> None:
        client = make_client()
        try:
            pending: dict[str, str] = {}
            for row in rows:
                pending[row[field]] = str(row[value])
                if len(pending) >= batch_size:
                    send(client, pending)
                    pending = {}
            if pending:
                send(client, pending)
        finally:
            client.close()

    df.select(field, value).foreachPartition(run)


def redis_client_factory(host: str, port: int, password: str | None = None) -> Callable[[], HashClient]:
    """Factory of Redis clients, for executors; needs the ``redis`` package there."""
    def make() -> HashClient:
        import redis

        client = redis.Redis(host=host, port=port, password=password)

        class _Client:
            def hset(self, key: str, mapping: dict[str, str]) -> None:
                client.hset(key, mapping=mapping)

            def hmget(self, key: str, fields: list[str]) -> list[str | None]:
                return client.hmget(key, fields)

            def close(self) -> None:
                client.close()

        return _Client()

    return make


def merge_statement(table: str, staging: str, key: str, value: str, batch: str | None = None, mysql: bool = False) -> str:
    """One statement that replaces ``value`` by key from a staging table.

    With column ``batch``, rows that a newer batch wrote stay as they are. MySQL
    has no MERGE; its own form needs a unique ``key``.
    """
    columns = [key, value, *([batch] if batch else [])]
    if mysql:
        newer = f"VALUES({batch}) >= {table}.{batch}"
        sets = ([f"{c} = IF({newer}, VALUES({c}), {table}.{c})" for c in columns[1:]] if batch  # the batch comes last: it is compared before
                else [f"{value} = VALUES({value})"])
        return (f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {', '.join(sets)}")
    return (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED{f' AND s.{batch} >= t.{batch}' if batch else ''} THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in columns[1:])} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join(f's.{c}' for c in columns)})")


def jdbc_upsert(spark: SparkSession, changes: DataFrame, url: str, table: str, key: str,
                value: str, properties: dict[str, str], batch_id: int | None = None) -> None:
    """Upsert ``changes`` (one row per key) into ``table`` replacing values.

    Rows go from the executors to a staging table with Spark's JDBC writer;
    then one set-based statement, issued over a single driver-side
    connection, applies them. No rows pass through the driver. With ``batch_id``,
    the table's column ``batch_id`` keeps older batches from replacing newer values.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    batch = None if batch_id is None else "batch_id"
    staged = changes.select(key, value, *([F.lit(batch_id).cast("long").alias(batch)] if batch else []))
    staged.write.mode("overwrite").jdbc(url, staging, properties=properties)
    merge = merge_statement(table, staging, key, value, batch, url.startswith(("jdbc:mysql", "jdbc:mariadb")))
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        stmt.close()
    finally:
        conn.close()


class _ForeachAdapter:
    """Adapts a :class:`PartitionWriter` factory to Spark's streaming foreach protocol."""

    def __init__(self, make_writer: Callable[[], PartitionWriter]):
        self.make_writer = make_writer

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.writer = self.make_writer()
        self.writer.open(partition_id, epoch_id)
        return True

    def process(self, row: Row) -> None:
        self.writer.process(row)

    def close(self, error: BaseException | None) -> None:
        self.writer.close(error)


def start_foreach_writer(stream: DataFrame, make_writer: Callable[[], PartitionWriter], checkpoint: str,
                         available_now: bool = False, trigger_interval: str | None = None):
    """Hand every row of a stream to one writer per partition and micro-batch."""
    writer = stream.writeStream.foreach(_ForeachAdapter(make_writer)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()
