"""Token ids in directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id; a bitmap tells which ids go on, and their next chunks follow each
other on level 1, and so on. A directory of the bits set before each block of
the bitmap leads from an id on one level to its place on the next, so any id
can be read without decoding its neighbours, and small ids stay short.

A store is a folder of Parquet rows without compression. Each row is a segment
of whole documents. They stand in ascending order of their ids, or in an order
of the caller's, so that a shuffled mix stays shuffled.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessel.llm.common import column
from tessel.session import scratch_path
from tessel.sources.tables import load_table

#: Tokens after which a segment ends with the current document.
SEGMENT_TOKENS = 1 << 18
#: Bits of a bitmap between two entries of its directory.
RANK_BITS = 512
#: Encoded words that a worker remembers before it starts anew.
CACHE_WORDS = 500_000

SEGMENT = ("part int, offset long, keys array<long>, lengths array<long>, n_tokens long, "
           "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


class Encoder:
    """A tokenizer of the tokenizers library that remembers words.

    A byte-level tokenizer that splits texts into words by rule never merges
    across the space that begins a word. Texts then are encoded word by word,
    each new word once; a text where a space can't be told to begin a word, or
    that holds a special token's string, is encoded whole.
    """

    _UNCLEAR = re.compile(r"\s \s|\s $")

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not parts.get("normalizer"))
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins[[i for t, i in vocabulary.items() if t.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        plain = [w for w in words if w and not w[0].isspace()]
        if plain:
            ids = self._encode(" " + " ".join(plain))
            starts = np.append(np.flatnonzero(self.begins[ids]), len(ids)) * 4
            data = ids.tobytes()
            self.words.update(zip(plain, (data[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()))))
        for w in words.difference(plain):
            self.words[w] = self._encode(" " + w).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_word or self._UNCLEAR.search(text) or any(s in text for s in self.special):
            return self._encode(text).tobytes()
        first, *words = text.split(" ")
        new = set(words).difference(self.words)
        if new:
            self._learn(new)
            if not self.words.keys() >= set(words):  # the memory was cleared
                self._learn(set(words).difference(self.words))
        return (self._encode(first).tobytes() if first else b"") + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder per worker process and tokenizer."""
    return Encoder(spec)


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of the ids' directly addressable code."""
    levels, ids = [], ids.astype(np.uint32)
    while len(ids) or not levels:
        more = ids > 255
        counts = np.add.reduceat(more, np.arange(0, len(ids), RANK_BITS), dtype=np.uint32) if len(ids) else np.empty(0, np.uint32)
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes()})
        ids = ids[more] >> np.uint32(8)
    return levels


def unpack_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    at, ids = None, np.empty(0, np.uint32)
    for k, level in enumerate(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if k == 0:
            ids, at = chunks, np.arange(len(chunks))
        else:
            ids[at] |= chunks << np.uint32(8 * k)
        at = at[np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)]
    return ids


def id_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at one position of a segment, read from its own chunks alone."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * k)
        if not level["more"][position // 8] >> (position % 8) & 1:
            break
        block = position // RANK_BITS
        ahead = int.from_bytes(level["more"][block * RANK_BITS // 8:position // 8 + 1], "little")
        ahead &= (1 << (position - block * RANK_BITS)) - 1
        position = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + ahead.bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 key: str = "doc_id", text: str = "text", segment_tokens: int = SEGMENT_TOKENS,
                 order: list[Column] | None = None) -> None:
    """Encode every text, add ``end_id`` to each, and write the store ``path``.

    Documents stand in ascending order of the columns ``order``; without them,
    of ``key``, null keys first, equal keys by a hash of their text. Null and
    empty texts hold the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, offset = encoder(spec).encode, TaskContext.get().partitionId(), 0
        keys, data, size = [], [], 0

        def made() -> pa.RecordBatch:
            levels = pack_ids(np.frombuffer(b"".join(data), "<u4"))
            row = {"part": part, "offset": offset, "keys": keys, "lengths": [len(d) // 4 for d in data],
                   "n_tokens": size, "levels": levels}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(k)
                data.append(encode(t.as_py() or "") + end)
                size += len(data[-1]) // 4
                if size >= segment_tokens:
                    yield made()
                    keys, data, size, offset = [], [], 0, offset + size
        if keys:
            yield made()

    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("offset", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("levels", pa.list_(level))])
    places = order or [column(key).cast("long"), F.xxhash64(column(text))]
    names = [f"place_{k}" for k in range(len(places))]
    (docs.select(column(key).cast("long").alias("key"), column(text).alias("text"), *[p.alias(n) for p, n in zip(places, names)])
     .repartitionByRange(*names).sortWithinPartitions(*names).select("key", "text")
     .mapInArrow(segments, SEGMENT).write.option("compression", "none").parquet(path))


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the ids in all segments before.

    Each part knows its segments' offsets, so only the parts, one row for each
    task that wrote the store, are summed up and broadcast.
    """
    store = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    return store.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("offset"))


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at one position of the whole store."""
    found = segment_starts(spark, path).where(
        (F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position)).select("start", "levels").first()
    if found is None:
        raise IndexError(position)
    return id_at(found["levels"], position - found["start"])


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, read
    from the store."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, lengths, levels = (batch.column(c)[row].as_py() for c in range(4))
                data = memoryview(unpack_ids(levels).astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + starts), pa.array(lengths, pa.int64()),
                     pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    return segment_starts(spark, path).select("start", "keys", "lengths", "levels").mapInArrow(
        read, "key long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2,
                     order: list[Column] | None = None) -> DataFrame:
    """Write ``docs`` as a token store in the shared folder and return what it
    holds: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. ``order`` is
    that of ``write_tokens``."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file, end_id, order=order)
    return stored_documents(docs.sparkSession, path).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token store entries of all documents; the tokenizer is
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR unless a file is given."""
    return encode_documents(load_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
