"""Token files: the ids of all documents in ascending ``doc_id`` order, compressed in independent blocks.

A token file is a Parquet file written by Spark, so a lost executor leaves no half-written file behind. Each row
is a run of whole documents with their lengths and the coded blocks of their ids (see ``range_coder``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.durable import fresh_folder
from tempest.llm.range_coder import decode_blocks, encode_blocks

RUN_IDS = 4_000_000
REMEMBERED_CHARACTERS = 16_000_000
RUN = "part int, before long, doc_ids array<long>, lengths array<long>, ids array<int>, counts array<long>, blocks array<binary>"
RUN_NAMES = [field.split()[0] for field in RUN.split(", ")]
RUN_TYPES = [pa.int32(), pa.int64(), *[pa.list_(t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())]]
# Letters and the marks behind them; an apostrophe may belong to the letters next to it.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
WORD_END = "</w>"


class WordTokenizer:
    """Encodes texts word by word and remembers words; exact because no token of the tokenizer spans a space.

    The tokenizer lowers letters and parts them from punctuation, so a word of Latin letters is encoded
    once for all its forms: in lower case and without the marks behind it. Such words are encoded many at a time and
    told apart by the tokens that end a word. They need no normalizing and part at spaces, which spares most of
    the tokenizer's work on the text before it forms tokens.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters_tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters_tokenizer.normalizer = None
        self.letters_tokenizer.pre_tokenizer = Sequence([Split(" ", "removed"), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.characters = 0

    def _remember(self, new: list[str]) -> None:
        plain, others, marked = [], [], []
        for word in new:
            parts = PLAIN_WORD.fullmatch(word)
            if not parts:
                others.append(word)
                continue
            letters, mark = parts[1].lower(), parts[2]
            plain.append(letters)
            if mark:
                others.append(mark)
            if letters != word:
                marked.append((word, letters, mark))
        plain = list(set(plain).difference(self.known))
        for at in range(0, len(plain), 4096):
            words = plain[at:at + 4096]
            lines = [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)]
            ids = np.concatenate([np.array(line.ids, dtype="<u4") for line in self.letters_tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            data, ends = ids.tobytes(), ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            for word, begin, end in zip(words, [0, *ends[:-1]], ends, strict=True):
                self.known[word] = data[begin:end]
        others = sorted(set(others).difference(self.known))
        for word, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, dtype="<u4").tobytes()
        for word, letters, mark in marked:
            self.known[word] = self.known[letters] + self.known[mark]
        self.characters += sum(map(len, plain)) + sum(map(len, new))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text ends in them; a null text has none."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {"": b""}, 0
        coded = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(coded) if ids is None]
        self._remember([distinct[i] for i in new])
        for i in new:
            coded[i] = self.known[distinct[i]]
        size = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        pool = np.frombuffer(b"".join(coded), dtype="<u4")
        which = words.indices.to_numpy()
        n = size[which]
        upto = np.concatenate([[0], np.cumsum(n)])
        ids = pool[np.repeat((np.cumsum(size) - size)[which] - upto[:-1], n) + np.arange(upto[-1])]
        return ids, upto[np.cumsum(pc.list_value_length(split).to_numpy())]


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Tokenize every whole text, append ``end_id`` to each and write token files to the new ``folder``.

    ``docs`` needs ``doc_id`` (not null) and ``text``; null texts are empty and hold the end id only. Repeated rows are
    all written. Only the texts are shuffled, once, by ranges of ``doc_id``. Ids must be below 2**16.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        tokenizer = _tokenizer(tokenizer_file)
        doc_ids, lengths, held, count, before = [], [], [], 0, 0

        def written() -> pa.RecordBatch:
            ids = np.concatenate(held)
            counts = np.bincount(ids)
            present = np.flatnonzero(counts)
            values = [part, before, np.concatenate(doc_ids), np.concatenate(lengths), present, counts[present], encode_blocks(ids, counts)]
            return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(values, RUN_TYPES)], names=RUN_NAMES)

        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                ids, ends = tokenizer.encode(batch.column("text"))
                held.append(np.insert(ids, ends, end_id))
                lengths.append(np.diff(ends, prepend=0) + 1)
                doc_ids.append(batch.column("doc_id").to_numpy())
                count += len(held[-1])
                if count >= RUN_IDS:
                    yield written()
                    before += count
                    doc_ids, lengths, held, count = [], [], [], 0
        if count:
            yield written()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, RUN).write.parquet(folder))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            before, earlier, doc_ids, lengths, present, counted, blocks = (c[at] for c in batch.columns)
            lengths, present = lengths.values.to_numpy(), present.values.to_numpy()
            counts = np.zeros(present.max() + 1, dtype=np.int64)
            counts[present] = counted.values.to_numpy()
            data = decode_blocks(blocks.as_py(), counts).astype("<u4", copy=False)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            starts = pa.array(ends[:-1] + before.as_py() + earlier.as_py(), type=pa.int64())
            for i in range(0, len(lengths), 4096):
                edges = ends[i:i + 4097]
                texts = pa.array([data[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], type=pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids.values[i:i + 4096], starts[i:i + 4096], texts], names=["doc_id", "start", "ids"])


def read_token_files(spark, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit integers)."""
    runs = spark.read.schema(RUN).parquet(folder)
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (runs.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
             .select("part", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("earlier")))
    return runs.join(F.broadcast(parts), "part").select("before", "earlier", "doc_ids", "lengths", "ids", "counts", "blocks").mapInArrow(
        _read, "doc_id long, start long, ids binary")


def document_tokens(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files of the whole ``documents`` table and report each document as read back.

    ``tokenizer_dir`` holds the tokenizer file and defaults to the folder named by ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, 2, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
