"""Exact encoding and decoding with merge-type (BPE) SentencePiece models.

A text's merges can be found without replaying them. A sequence of pieces is the encoding of
a text exactly if each two neighbours are the encoding of their own joined text. So the encoder
walks forward with the longest matching piece, checks it against the one before, and steps back
where no piece fits. A position that led nowhere is marked, so none is tried twice.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 1_000_000


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


class PieceCodec:
    """Encoder and decoder for one model file; needs a merge-type model with byte fallback."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(byte_ids) < 256:
            raise ValueError("the model has no byte fallback")
        if any(model.is_unused(i) for i in range(size)):
            raise ValueError("models with unused pieces are not supported")
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.ids = {names[i]: i for i in range(size)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.normalize = model.normalize
        self.prefixed = model.normalize("a").startswith(SPACE)
        self.longest = max(map(len, self.ids))
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")
                        for piece in self.ids}
        self.coded = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        inner = {c for piece in self.ids if len(piece) > 1 for c in piece}
        after = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        alone = "" if "\n" in inner else "\n"
        self.words = None if after else re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + ("|\n" if alone else ""))
        self.known: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        unknown = model.decode([model.unk_id()]).encode()
        self.texts = [b"" if model.is_control(i) else unknown if model.is_unknown(i) else
                      bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else
                      names[i].replace(SPACE, " ").encode() for i in range(size)]

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: best score first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joined text is merged anew."""
        pair = (left, right)
        found = self.fits.get(pair)
        if found is None:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            found = self.fits[pair] = self.merged(left + right) == [left, right]
        return found

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalised text; a character that no piece holds stands alone."""
        longest = {end - len(piece) + 1: piece for end, piece in self.matcher.iter_long(text)}
        failed = bytearray(len(text) + 1)
        fits, shorter = self.fits.get, self.shorter.get
        found: list[str] = []
        last, at = "", 0
        piece = longest.get(0) or text[:1]
        while piece or found:
            while piece and (failed[at + len(piece)] or last and not (
                    fits((last, piece)) or (last, piece) not in self.fits and self.fit(last, piece))):
                piece = shorter(piece)
            if piece:
                found.append(piece)
                last = piece
                at += len(piece)
                if at == len(text):
                    break
                piece = longest.get(at) or self._longest_from(text, at)
            else:
                failed[at] = 1
                at -= len(found.pop())
                piece = shorter(last)
                last = found[-1] if found else ""
        return found

    def _longest_from(self, text: str, at: int) -> str:
        """The longest piece that starts at ``at``, where the steady walk has passed it over."""
        for end, piece in self.matcher.iter_long(text, at, min(len(text), at + self.longest)):
            return piece if end - len(piece) + 1 == at else text[at]
        return text[at]

    def _as_bytes(self, character: str) -> bytes:
        return np.array([self.byte_ids[b] for b in character.encode()], dtype=np.int32).tobytes()

    def _word_ids(self, word: str) -> bytes:
        coded = b"".join([self.coded.get(piece) or self._as_bytes(piece) for piece in self.pieces(word)])
        if len(word) <= 64:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = coded
        return coded

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers; the same word is encoded once."""
        normal = self.normalize(text)
        known = self.known.get
        return b"".join([known(w) or self._word_ids(w) for w in (self.words.findall(normal) if self.words else [normal])])

    def decode(self, ids: Iterable[int]) -> str:
        texts = self.texts
        text = b"".join([texts[i] for i in ids]).decode("utf-8", "one_mark_per_byte")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text, as the model's own library encodes it.

    No begin or end ids are added. A null or empty text has no ids. Rows may repeat; other
    columns are ignored. ``model_file`` must be readable on every executor.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                coded = [codec.encode(t) if t else b"" for t in batch.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(c) // 4 for c in coded])
                ids = pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()),
                                               pa.array(np.frombuffer(b"".join(coded), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) with ``decoded``, the text that the ids stand for; null ids give an empty one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                ids = batch.column("ids").flatten().to_numpy().tolist()
                ends = np.cumsum([0, *pc.list_value_length(batch.column("ids")).fill_null(0).to_pylist()]).tolist()
                texts = [codec.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, type=pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for the whole ``documents`` table.

    ``tokenizer_dir`` holds the model file and defaults to the folder named by ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
