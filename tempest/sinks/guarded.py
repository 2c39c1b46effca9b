"""Writers for external stores that never replace a value by an older one.

Each value is stored with the ``seq`` of its reading, and the store itself compares them. A batch that comes late or
again therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tempest.functions.text import double_text
from tempest.sinks.transports import _batches, upsert_jdbc

# Sets a field of the hash KEYS[1] unless KEYS[2], which holds each field's seq, has a higher one. ARGV: field, seq, value, ...
REDIS_SET_NEWER = """
for i = 1, #ARGV, 3 do
  local held = redis.call('HGET', KEYS[2], ARGV[i])
  if not held or tonumber(ARGV[i + 1]) >= tonumber(held) then
    redis.call('HSET', KEYS[1], ARGV[i], ARGV[i + 2])
    redis.call('HSET', KEYS[2], ARGV[i], ARGV[i + 1])
  end
end"""

MERGE_NEWER_SQL = """MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key}
WHEN MATCHED AND (t.seq IS NULL OR s.seq >= t.seq) THEN UPDATE SET {updates}
WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"""


def _each_task(rows: DataFrame, factory: Callable, size: int, send: Callable) -> None:
    def run(part):
        client = factory()
        try:
            for some in _batches(part, size):
                send(client, some)
        finally:
            client.close()
    rows.foreachPartition(run)


def hash_store(name: str, factory: Callable, size: int = 1000) -> Callable[[DataFrame, DataFrame], None]:
    """Latest temperatures as text in hash ``name``. Clients have ``set_newer(name, [(field, seq, value), ...])``."""
    def write(latest: DataFrame, documents: DataFrame) -> None:
        _each_task(latest.select("id", "seq", double_text("temp").alias("temp")), factory, size,
                   lambda client, rows: client.set_newer(name, [(r["id"], r["seq"], r["temp"]) for r in rows]))
    return write


def index_store(index: str, factory: Callable, size: int = 500) -> Callable[[DataFrame, DataFrame], None]:
    """All readings as documents of text fields, named by their seq. Clients have ``bulk_index(index, [(id, document), ...])``."""
    def write(latest: DataFrame, documents: DataFrame) -> None:
        _each_task(documents.select("seq", "id", double_text("temp").alias("temp"), documents["ts"].cast("string").alias("ts")), factory, size,
                   lambda client, rows: client.bulk_index(index, [(str(r["seq"]), {c: r[c] for c in ("id", "temp", "ts")}) for r in rows]))
    return write


def table_store(spark: SparkSession, url: str, table: str, **properties: str) -> Callable[[DataFrame, DataFrame], None]:
    """Latest temperatures in a relational table with columns ``id``, ``seq`` and ``temp``."""
    def write(latest: DataFrame, documents: DataFrame) -> None:
        upsert_jdbc(spark, latest, url, table, "id", properties, statement=MERGE_NEWER_SQL)
    return write


def redis_newer_client(host: str, port: int = 6379, **settings) -> Callable:
    """Factory of clients for :func:`hash_store` (needs the ``redis`` package on the executors)."""
    def make():
        import redis

        class _Client:
            def __init__(self):
                self.connection = redis.Redis(host=host, port=port, **settings)
                self.script = self.connection.register_script(REDIS_SET_NEWER)

            def set_newer(self, name, values):
                self.script(keys=[name, f"{name}:seq"], args=[x for value in values for x in value])

            def close(self):
                self.connection.close()
        return _Client()
    return make
