"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few texts are ever confirmed as toxic, and what is unlabelled isn't all clean. The classifier therefore learns from
positives and unlabelled texts only: the risk of taking a text for clean is measured on the unlabelled ones and
corrected by what the share of toxic texts among them must contribute. The corrected part can't fall below zero
(non-negative positive-unlabelled learning, Kiryo et al., 2017).

A text is the set of its words' beginnings, so an insult counts with all its endings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
FEATURES = 4096
# Standard errors by which a word beginning's share among confirmed texts must differ from its share among all.
CONTRAST = 4.0
# Texts that the classifier is fitted on: so many confirmed toxic ones and so many unlabelled ones at most.
POSITIVES = 20_000
UNLABELLED = 20_000
TOXIC_SCORE = 0.7
_REMEMBERED_WORDS = 500_000


class WordBeginnings:
    """Buckets of the words of a text and of their first 4, 5 and 6 letters; words seen before are looked up."""

    def __init__(self, columns: np.ndarray | None = None):
        self.columns = columns
        self.known: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        buckets = {zlib.crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS for x in (word[:4], word[:5], word[:6], word)}
        if self.columns is not None:
            buckets = {int(self.columns[b]) for b in buckets} - {-1}
        if len(self.known) >= _REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = own = tuple(buckets)
        return own

    def of(self, text: str | None) -> list[int]:
        known, found = self.known, set()
        for word in set(WORD.findall((text or "").lower())):
            own = known.get(word)
            found.update(self._word(word) if own is None else own)
        return sorted(found)


@dataclass
class ToxicityModel:
    """``columns`` gives the weight's place for each bucket, or -1 for a bucket without one."""
    columns: np.ndarray
    weights: np.ndarray
    bias: float


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], width: int, prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier over sets of features numbered below ``width``.

    ``prior`` is the share of positives among the unlabelled sets. While the corrected risk of the negatives is below
    zero, a step raises it again instead of lowering the total.
    """
    n, m = len(positive), len(unlabelled)
    sizes = [len(x) for x in positive + unlabelled]
    row, column = np.repeat(np.arange(n + m), sizes), np.concatenate([*positive, *unlabelled]).astype(np.int64)
    weights = np.zeros(width + 1)
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], minlength=n + m) + weights[-1]
        up, um = margin[:n], margin[n:]
        negative_risk = _softplus(um).mean() - prior * _softplus(up).mean()
        slope = np.concatenate([-prior / n * _chance(up), _chance(um) / m])
        if negative_risk < 0:
            slope = -slope
        else:
            slope[:n] -= prior / n * _chance(-up)
        gradient = np.append(np.bincount(column, slope[row], minlength=width), slope.sum()) + decay * weights
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many positive texts and in how many texts at all each bucket occurs."""
    words, counts = WordBeginnings(), np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, positive in zip(batch.column("text").to_pylist(), batch.column("positive").to_pylist()):
            buckets = words.of(text)
            counts[1, buckets] += 1
            if positive:
                counts[0, buckets] += 1
    at = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[0, at]), pa.array(counts[1, at])],
                                     names=["bucket", "positives", "texts"])


def _sets(columns: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordBeginnings(columns)
        for batch in batches:
            found = [np.array(words.of(text), dtype=np.int16).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("positive"), batch.column("drawn"), pa.array(found, type=pa.binary())],
                                             names=["positive", "drawn", "found"])
    return run


def _drawn(share: float, purpose: str) -> Column:
    """A fixed random choice of about ``share`` of all documents, another one for each purpose."""
    return F.pmod(F.xxhash64(F.lit(purpose), "doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))


def fit_toxicity(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED,
                 features: int = FEATURES) -> ToxicityModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``); pass only rows to learn from.

    About ``positives`` confirmed texts and ``unlabelled`` others at most fit the classifier, drawn by a hash of ``doc_id``. Which
    word beginnings it looks at follows from counts over all texts. The labels also give the share of toxic texts.
    Null labels count as unlabelled. Returns None if no text is confirmed or none is there.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    toxic, all_labels = known.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.lit(1))).first()
    total = docs.count()
    if not toxic or not total:
        return None
    chosen = F.broadcast(known.where((F.col("toxic") == 1) & _drawn(positives / toxic, "positive")).select("doc_id").distinct()
                         .withColumn("positive", F.lit(True)))
    marked = docs.select("doc_id", "text").join(chosen, "doc_id", "left").fillna(False, ["positive"])
    counts = (marked.select("text", "positive").mapInArrow(_count, "bucket int, positives long, texts long")
              .groupBy("bucket").agg(F.sum("positives").alias("positives"), F.sum("texts").alias("texts")))
    share, confirmed = F.col("texts") / total, min(toxic, positives)
    contrast = F.abs(F.col("positives") / confirmed - share) / F.sqrt(share * (1 - share) / confirmed + 1 / total / confirmed)
    telling = counts.where(contrast >= CONTRAST)
    best = [r["bucket"] for r in telling.orderBy(F.desc(contrast), "bucket").limit(features).select("bucket").collect()]
    columns = np.full(BUCKETS, -1, dtype=np.int16)
    columns[best] = np.arange(len(best))
    drawn = marked.withColumn("drawn", _drawn(unlabelled / total, "unlabelled")).where("positive or drawn")
    found = drawn.select("text", "positive", "drawn").mapInArrow(_sets(columns), "positive boolean, drawn boolean, found binary").toPandas()
    sets = found["found"].map(lambda x: np.frombuffer(x, dtype=np.int16))
    confirmed_sets, others = sets[found["positive"]].tolist(), sets[found["drawn"]].tolist()
    if not confirmed_sets or not others:
        return None
    return ToxicityModel(columns, *fit_positive_unlabelled(confirmed_sets, others, len(best), toxic / all_labels))


def _score(model: ToxicityModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordBeginnings(model.columns)
        for batch in batches:
            margins = np.array([model.weights[words.of(text)].sum() for text in batch.column("text").to_pylist()]) + model.bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_chance(margins))], names=["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.7 on) for every row of ``docs``.

    Null and empty texts get the score of a text without known words; without a model every score is 0. Equal texts get
    equal scores. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    scored = rows.select("doc_id", F.lit(0.0).alias("score")) if model is None else rows.mapInArrow(_score(model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents that no model learns from, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Scores for the whole ``documents`` table, learned from what is not held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
