"""Language labels for whole texts, with spans where the language changes.

A word's writing system narrows the languages it can belong to. Letter trigrams score
the word under each of them. The best path through a text's words then pays a penalty
for every change of language (Viterbi), so stray foreign words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First code point of each range and the writing system that its letters belong to.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"), (0x0E80, "lao"),
    (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x1780, "khmer"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
RARE_SCRIPT = 0.002
_FIRST = np.array([first for first, _ in SCRIPT_RANGES])
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
_PIECE_CHARS = 1 << 19


def _pieces(text: str) -> Iterator[str]:
    """A long text in parts that end at a space where one is near."""
    at = 0
    while len(text) - at > _PIECE_CHARS:
        cut = text.rfind(" ", at + _PIECE_CHARS // 2, at + _PIECE_CHARS)
        cut = at + _PIECE_CHARS if cut < 0 else cut
        yield text[at:cut]
        at = cut
    yield text[at:]


_letter_table: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For every code point its lower-case letter's code point, or 0 if it is no letter or mark within a word."""
    global _letter_table
    if _letter_table is None:
        table = np.zeros(0x110000, dtype=np.uint32)
        for c in range(0x110000):
            x = chr(c)
            if x.isalpha():
                low = x.lower()
                table[c] = ord(low) if len(low) == 1 else c
        _letter_table = table
    return _letter_table


@dataclass
class Words:
    """The words of one text piece: letters, scripts, and hashed trigrams in word order."""
    begins: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    buckets: np.ndarray
    first: np.ndarray


def _words(text: str) -> Words:
    """Letter runs with the hashed trigrams around each of their letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    low = np.zeros(len(codes) + 2, dtype=np.uint32)
    low[1:-1] = _letters()[codes]
    at = np.flatnonzero(low)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    hashed = (low[at - 1] * np.uint32(0x9E3779B1) + low[at]) * np.uint32(0x85EBCA77) + low[at + 1]
    buckets = (hashed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    scripts = _SCRIPT[np.searchsorted(_FIRST, low[at[first]], side="right") - 1]
    return Words(at[first] - 1, at[np.append(first[1:], len(at)) - 1] if len(at) else at, scripts, buckets, first)


@dataclass
class LanguageModel:
    """Learned languages with trigram scores and the writing systems that each uses."""
    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word per language; a language that doesn't use its script is out of question."""
        if not len(words.first):
            return np.empty((0, len(self.languages)), dtype=np.float32)
        scores = np.add.reduceat(self.scores[words.buckets], words.first, axis=0)
        allowed = self.scripts[words.scripts]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, scores - np.float32(1000))


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Each text's best sequence of languages, for texts whose word scores follow one another.

    All texts step forward together, longest first, so one step is one array operation."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(steps), side="right")
    stayed = np.zeros(scores.shape, dtype=bool)
    leader = np.zeros(len(scores), dtype=np.int32)
    best = np.zeros((len(sizes), scores.shape[1]), dtype=np.float64)
    for t in range(steps):
        n = active[t]
        rows, now = starts[:n] + t, best[:n]
        top = now.max(axis=1)
        leader[rows] = now.argmax(axis=1)
        change = (top - penalty)[:, None]
        stayed[rows] = now >= change
        best[:n] = np.maximum(now, change) + scores[rows]
    path = np.zeros(len(scores), dtype=np.int32)
    state = best.argmax(axis=1).astype(np.int32)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        rows = starts[:n] + t
        path[rows] = state[:n]
        state[:n] = np.where(stayed[rows, state[:n]], state[:n], leader[rows])
    return path


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            own = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), dtype=np.int64))
            for piece in _pieces(text):
                words = _words(piece)
                own[:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(words.scripts, minlength=len(SCRIPTS))
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), type=pa.string()), pa.array(at.astype(np.int32)),
                                          pa.array(own[at])], names=["lang", "feature", "n"])


def fit_languages(docs: DataFrame, documents: int = 1000) -> LanguageModel:
    """Learn the labels in ``lang`` from about ``documents`` texts of each.

    The sample is drawn by a hash of ``doc_id``, so reruns agree. The driver receives
    feature counts only, at most 65,536 trigram buckets for each language.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    chance = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, documents / n)))]) \
        if sizes else F.lit(None)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance[F.col("lang")] * (1 << 20)) \
        if sizes else labelled.limit(0)
    counts = (sample.select("text", "lang").mapInArrow(_count_features, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["feature"].to_numpy(), i] = own["n"]
    grams, scripts = table[:BUCKETS] + 0.05, table[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         scripts > RARE_SCRIPT * scripts.sum(axis=0))


def _label(model: LanguageModel, penalty: float, with_spans: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                parts, begins, ends, lengths = [], [], [], []
                for text in batch.column("text").to_pylist():
                    count = offset = 0
                    for piece in _pieces(text or ""):
                        words = _words(piece)
                        parts.append(model.word_scores(words))
                        begins.append(words.begins + offset)
                        ends.append(words.ends + offset)
                        count, offset = count + len(words.first), offset + len(piece)
                    lengths.append(count)
                sizes = np.array(lengths)
                path = best_paths(np.concatenate(parts), sizes, penalty)
                begin, end = np.concatenate(begins), np.concatenate(ends)
                document = np.repeat(np.arange(len(sizes)), sizes)
                letters = np.zeros((len(sizes), len(model.languages)))
                np.add.at(letters, (document, path), end - begin)
                best = letters.argmax(axis=1)
                total = letters.sum(axis=1)
                score = letters[np.arange(len(sizes)), best] / np.maximum(total, 1)
                names = [model.languages[i] if n else "und" for i, n in zip(best, total)]
                spans = [[] for _ in names]
                if with_spans and len(path):
                    first = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
                    last = np.append(first[1:], len(path)) - 1
                    for i, j in zip(first, last):
                        spans[document[i]].append({"lang": model.languages[path[i]], "begin": int(begin[i]), "end": int(end[j])})
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(names, type=pa.string()), pa.array(score),
                    pa.array(spans, type=pa.list_(pa.struct([("lang", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))),
                ], names=["doc_id", "lang_pred", "score", "spans"])
    return run


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY,
                    with_spans: bool = True) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` its share of them, and ``spans``
    gives each stretch's language with its begin and end in code points. A null text, one
    without letters, or a model without languages gives ``und`` with score 0 and no spans.
    Equal shares go to the language first in the alphabet. Rows may repeat; each is labelled by
    itself. A text in a writing system that no known language uses gets the closest one by letters.
    """
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang:string,begin:bigint,end:bigint>>").alias("spans"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _label(model, penalty, with_spans),
        "doc_id long, lang_pred string, score double, spans array<struct<lang:string,begin:bigint,end:bigint>>")


def keep_known_languages(docs: DataFrame, model: LanguageModel, wanted: list[str] | None = None, least: float = 0.3) -> DataFrame:
    """``docs`` whose main language is one of ``wanted`` (all that the model knows, if None) and has at least the share ``least`` of
    the text's letters. A text that is null, empty or without letters has no language and goes. Columns stay as they are."""
    languages = set(model.languages if wanted is None else wanted) & set(model.languages)
    if not languages:
        return docs.limit(0)
    label = _label(model, SWITCH_PENALTY, False)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [name in languages and score >= least for part in label([batch])
                     for name, score in zip(part.column("lang_pred").to_pylist(), part.column("score").to_pylist())]
            yield batch.filter(pa.array(known, type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Labels for the whole ``documents`` table, learned from its labelled rows that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
