"""Word-count jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import words
from tempest.plans.common import duckdb_jvm_split, lines_chunking
from tempest.sources.tables import read_table


def _text(spark, base_dir):
    return read_table(spark, base_dir, "text_lines", spread=True)


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token across all text lines."""
    return words.word_count(_text(spark, base_dir))


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every token occurrence, that word's count so far in reading order."""
    text = _text(spark, base_dir)
    return words.running_word_count(text, lines_chunking(text, "line_id"))


def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with exact counts."""
    return words.top_words(_text(spark, base_dir), k)


def approx_top_words(spark: SparkSession, base_dir: str, counters: int = 1000, support: float = 0.002) -> DataFrame:
    """Frequent words with estimated counts from sketches of bounded size, at most N / ``counters`` too high;
    :func:`tempest.operators.words.frequent_words` is the exact form."""
    return words.heavy_hitters(_text(spark, base_dir), counters, support)


# -- Reference SQL (DuckDB, views named after the tables) --------------------------


_TOKENS = f"""t AS (SELECT line_id, {duckdb_jvm_split('value', ' ')} AS toks FROM text_lines),
tok AS (SELECT line_id, unnest(range(len(toks))) AS position, unnest(toks) AS word FROM t WHERE len(toks) > 0)"""

BATCH_WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT word, count(*) AS count FROM tok GROUP BY word"

STREAM_WORD_COUNT_SQL = f"""WITH {_TOKENS}
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position) AS count FROM tok"""

TOP_WORDS_SQL = f"""WITH {_TOKENS}, c AS (SELECT word, count(*) AS count FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20"""
