"""Writers for external stores, one client per task, batched and replay-safe.

Clients are injected as factories so that the same writer serves a real
store or a local stand-in; the factory runs on the executors.
"""

from __future__ import annotations

from typing import Callable, Iterable, Protocol

from pyspark.sql import DataFrame, SparkSession


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...
    def close(self) -> None: ...


class DocumentClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, dict]]) -> None: ...
    def close(self) -> None: ...


def _batches(rows: Iterable, size: int):
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def write_hash(df: DataFrame, name: str, client_factory: Callable[[], HashClient],
               field: str = "field", value: str = "value", batch_size: int = 1000) -> None:
    """``HSET name field value`` for every row, pipelined per batch.

    A field is written with its final value only (the payload holds one row
    per field), so writing the same rows again leaves the hash unchanged.
    """
    def run(rows):
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                client.hset_many(name, {r[field]: r[value] for r in batch})
        finally:
            client.close()
    df.select(field, value).foreachPartition(run)


def write_documents(df: DataFrame, index: str, client_factory: Callable[[], DocumentClient],
                    id_col: str = "doc_id", batch_size: int = 500) -> None:
    """Bulk-index each row as a document under its id; a retried batch overwrites the same ids."""
    cols = [c for c in df.columns if c != id_col]

    def run(rows):
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                client.bulk_index(index, [(r[id_col], {c: r[c] for c in cols}) for r in batch])
        finally:
            client.close()
    df.foreachPartition(run)


def redis_hash_client(host: str, port: int = 6379, **kwargs) -> Callable[[], HashClient]:
    """Factory of pipelined Redis clients (needs the ``redis`` package on the executors)."""
    def make():
        import redis

        class _Client:
            def __init__(self):
                self.conn = redis.Redis(host=host, port=port, **kwargs)

            def hset_many(self, name, mapping):
                pipe = self.conn.pipeline(transaction=False)
                pipe.hset(name, mapping=mapping)
                pipe.execute()

            def close(self):
                self.conn.close()
        return _Client()
    return make


def elasticsearch_client(hosts: list[str], **kwargs) -> Callable[[], DocumentClient]:
    """Factory of bulk-indexing clients (needs the ``elasticsearch`` package on the executors)."""
    def make():
        from elasticsearch import Elasticsearch, helpers

        class _Client:
            def __init__(self):
                self.es = Elasticsearch(hosts, **kwargs)

            def bulk_index(self, index, docs):
                helpers.bulk(self.es, ({"_index": index, "_id": i, "_source": d} for i, d in docs))

            def close(self):
                self.es.close()
        return _Client()
    return make


# Upsert of a staging table into the target by key, in the target's SQL dialect.
MERGE_SQL = """MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key}
WHEN MATCHED THEN UPDATE SET {updates}
WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"""

MYSQL_UPSERT_SQL = """INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}
ON DUPLICATE KEY UPDATE {mysql_updates}"""


def upsert_jdbc(spark: SparkSession, df: DataFrame, url: str, target: str, key: str,
                properties: dict[str, str], staging: str | None = None, statement: str = MERGE_SQL) -> None:
    """Upsert ``df`` into ``target``: update matching keys, insert the rest.

    The rows go to a staging table with Spark's JDBC writer, then one statement
    merges them into the target inside a single transaction, so the target
    changes all at once per batch and merging the same rows again changes nothing.
    """
    staging = staging or f"{target}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    cols = df.columns
    sql = statement.format(
        target=target, staging=staging, key=key, cols=", ".join(cols),
        values=", ".join(f"s.{c}" for c in cols),
        updates=", ".join(f"{c} = s.{c}" for c in cols if c != key),
        mysql_updates=", ".join(f"{c} = VALUES({c})" for c in cols if c != key))
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user"), properties.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one topic as a stream of frames (needs Spark's Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
            .withColumnRenamed("partition", "kafka_partition").withColumnRenamed("offset", "kafka_offset")
            .withColumnRenamed("timestamp", "kafka_ts"))


def publish(df: DataFrame, servers: str, topic: str) -> None:
    """Publish the ``value`` (and ``key``, if present) column of a batch to a topic."""
    cols = [c for c in ("key", "value") if c in df.columns]
    (df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
