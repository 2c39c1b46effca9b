"""Named functions callable from both the DataFrame API and SQL.

The bundled functions are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``)
whose bodies are built-in expressions, so they run inside generated code.
Python routes are kept for functions users bring: a vectorized pandas
aggregate and a Python table function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

# The 31-based JVM string hash over UTF-16 code units, folded in 64 bits.
HASH31_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION jvm_hash31(s STRING) RETURNS BIGINT RETURN
  CASE WHEN s = '' THEN CAST(0 AS BIGINT) ELSE
    aggregate(
      transform(sequence(0, octet_length(encode(s, 'UTF-16BE')) div 2 - 1),
                i -> CAST(conv(substr(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT)),
      CAST(0 AS BIGINT),
      (h, u) -> pmod(31 * h + u, 4294967296))
  END
"""

# hash_code(s, factor): (jvm_hash31(s) * factor) mod 2^32 as a signed 32-bit int.
# The factor is split into 16-bit halves so no product leaves 64 bits.
_PRODUCT = ("pmod(pmod(jvm_hash31(s) * (pmod(factor, 4294967296) div 65536), 4294967296) * 65536"
            " + jvm_hash31(s) * pmod(pmod(factor, 4294967296), 65536), 4294967296)")
HASH_CODE_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION hash_code(s STRING, factor BIGINT) RETURNS INT RETURN
  CAST(({_PRODUCT}) - (({_PRODUCT}) div 2147483648) * 4294967296 AS INT)
"""

# split_words(s, sep): JVM split of s on the literal sep, as (pos, word, length) rows,
# usable with LATERAL VIEW / inline in SQL.
SPLIT_WORDS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_tokens(s STRING, sep STRING) RETURNS ARRAY<STRING> RETURN
  CASE WHEN s = '' THEN array('')
       WHEN regexp_replace(s, concat('(?:\\\\Q', sep, '\\\\E)+\\\\z'), '') = '' THEN CAST(array() AS ARRAY<STRING>)
       ELSE split(regexp_replace(s, concat('(?:\\\\Q', sep, '\\\\E)+\\\\z'), ''), concat('\\\\Q', sep, '\\\\E'), -1)
  END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register the bundled functions in the session: ``hash_code``, ``split_tokens``."""
    spark.sql(HASH31_SQL)
    spark.sql(HASH_CODE_SQL)
    spark.sql(SPLIT_WORDS_SQL)


def _mean(values: pd.Series) -> float:
    """Mean from a (sum, count) accumulator."""
    total, count = float(values.sum()), int(values.count())
    return total / count if count else None


def mean_udaf():
    """The mean as a grouped-aggregate pandas UDF (batch only; native ``avg`` also streams)."""
    return pandas_udf(_mean, T.DoubleType())


class _SplitWords:
    """Python table function: one row per JVM-split token and its UTF-16 length."""

    def eval(self, text: str, sep: str):
        if text is None:
            return
        parts = text.split(sep)
        while parts and parts[-1] == "" and text != "":
            parts.pop()
        for i, word in enumerate(parts):
            yield i, word, len(word.encode("utf-16-be")) // 2


def split_words_udtf():
    return udtf(_SplitWords, returnType=T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("word", T.StringType()),
        T.StructField("length", T.IntegerType())]))


def register_python_functions(spark: SparkSession) -> None:
    """Register the Python routes: ``mean_udaf`` (aggregate) and ``split_words`` (table function)."""
    spark.udf.register("mean_udaf", mean_udaf())
    spark.udtf.register("split_words", split_words_udtf())


def call(name: str, *cols):
    """Call a registered function from the DataFrame API."""
    return F.call_function(name, *cols)


def table_aggregate(df, keys: list[str], fn, schema, salt_col: str | None = None, shards: int = 0):
    """Run a user table aggregate ``fn(pandas group) -> pandas rows`` per group of ``keys``.

    With ``shards`` > 1 it runs in two phases: first on sub-groups split by a
    hash of ``salt_col``, then once more per group over those partial outputs.
    That is exact for aggregates whose result over a union equals their result
    over the partial results (top-k, min/max, distinct sets), and it bounds
    what one task receives for a hot key to ``1/shards`` of the key plus
    ``shards`` partial outputs.
    """
    if shards and shards > 1:
        salted = df.withColumn("__shard", F.pmod(F.xxhash64(salt_col), F.lit(shards)))
        partial = salted.groupBy(*keys, "__shard").applyInPandas(
            lambda pdf: fn(pdf.drop(columns="__shard")), schema)
        return partial.groupBy(*keys).applyInPandas(fn, schema)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def top_k_distinct_pandas(k: int, value: str = "temperature", key: str = "sensor_id"):
    """A user table aggregate: the ``k`` highest distinct values of a group with their rank."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        column = value if value in pdf.columns else "temp"
        vals = sorted(set(pdf[column].tolist()), reverse=True)[:k]
        sid = pdf[key].iat[0] if len(pdf) else None
        return pd.DataFrame({key: [sid] * len(vals), "rank": list(range(1, len(vals) + 1)), "temp": vals}).astype(
            {"rank": "int32"})
    return fn
