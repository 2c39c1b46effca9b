"""From raw documents to token ids of a training mix, in five stages.

Each stage reads what the one before it kept, written as Parquet in between, so a lost executor never costs
more than the stage at work. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.durable import fresh_folder
from tempest.llm.languages import fit_languages, keep_known_languages
from tempest.llm.mixing import mix_sources
from tempest.llm.near_duplicates import near_duplicates
from tempest.llm.pieces import encode_texts
from tempest.llm.secrets import redact_secrets


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents without a main language: no letters, or no language that holds three in ten of them."""
    return keep_known_languages(docs, fit_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and each row once."""
    others = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns).dropDuplicates()


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts and counts their characters anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as many times as the mix by source weights asks for."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    return (docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix; the model file lies in the folder named by ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("known language", known_language),
    ("near-duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("token ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
