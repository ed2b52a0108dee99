"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, a group of tokens ends too, and every token of one side is linked with
every token of the other side in its group. The more documents hold two ids
linked, the better they correspond.

Pairs of ids are counted like an external sort. Each task writes its records of
pair and document in sorted runs, compressed with Zstandard and dealt into parts
by the first tokenizer's id. A heap merges the runs of a part and adds up how
many documents hold each pair. All pairs of a first id then stand together,
which shows its most frequent partners. With these counts each run is read once
more, and every document gets its share back.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessel.llm.common import column
from tessel.llm.tokens import Encoder, default_tokenizer
from tessel.session import scratch_path
from tessel.sources.tables import load_table

#: Characters that a task aligns at once, and links after which it ends a run.
SLICE_CHARS, RUN_LINKS = 1 << 19, 1 << 22
#: Bits that number the documents of a run.
DOC_BITS = 20
#: Parts of the first tokenizer's ids, and runs that one heap merges.
PARTS, FAN_IN = 16, 128

_RUNS = ("place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "run long, part int, pairs binary, held binary, docs binary, repeats binary")


def byte_level_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes:
    printable Latin-1 characters for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a piece tokenizer (B)
    and links their tokens."""

    def __init__(self, spec: str, model: bytes):
        self.encoder = Encoder(spec)
        self.encoder.tokenizer.encode_special_tokens, self.encoder.special = True, []
        alphabet = byte_level_alphabet()
        words = self.encoder.tokenizer.get_vocab()
        self.bytes_a = [b""] * (max(words.values()) + 1)
        for word, k in words.items():
            self.bytes_a[k] = bytes(alphabet[c] for c in word) if all(c in alphabet for c in word) else word.encode()
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in ((k, self.pieces.id_to_piece(k)) for k in range(self.pieces.get_piece_size()))]
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in x]) for x in (self.bytes_a, self.bytes_b))
        #: Every id with what follows it in a written group: A's inside and at the end, then B's.
        self.written = [b"%d%s" % (k, end) for known, ends in ((self.bytes_a, (b",", b"|")), (self.bytes_b, (b",", b";")))
                        for end in ends for k in range(len(known))]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers; none where either doesn't keep the text's bytes."""
        none = np.empty(0, np.int64)
        for text, b in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            whole = f" {text}".encode()
            if not text or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                yield none, none
                continue
            a = np.frombuffer(self.encoder.encode(f" {text}"), "<u4").astype(np.int64)
            same = b"".join(map(self.bytes_a.__getitem__, a.tolist())) == whole
            yield (a, np.array(b, np.int64)) if same else (none, none)

    def align(self, texts: list[str | None]) -> tuple[list[list], Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Per text: tokens of A and B, groups, links and the digest of its
        groups; and the links as arrays of pairs ``a * size of B + b`` and texts."""
        ids = list(self.encode(texts))
        found = [k for k, (a, _) in enumerate(ids) if len(a)]
        report = [[0, 0, 0, 0, ""] for _ in ids]
        if not found:
            return report, iter(())
        a, b = (np.concatenate([ids[k][side] for k in found]) for side in (0, 1))
        end_a, end_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.zeros((2, end_a[-1] + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        from_a, from_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b

        # Both sides of a group in the order in which they are written.
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + from_b[group_a]] = a + len(self.bytes_a) * last_a
        codes[np.arange(len(b)) + (from_a + in_a)[group_b]] = 2 * len(self.bytes_a) + b + len(self.bytes_b) * last_b
        n_a, n_b = (np.array([len(ids[k][side]) for k in found]) for side in (0, 1))
        first = group_a[np.cumsum(n_a) - n_a]
        groups, links = np.diff(first, append=len(in_a)), np.add.reduceat(in_a * in_b, first)
        place = 0
        for k, row in zip(found, zip(n_a.tolist(), n_b.tolist(), groups.tolist(), links.tolist())):
            size = row[0] + row[1]
            written = b"".join(map(self.written.__getitem__, codes[place:place + size].tolist()))[:-1]
            report[k] = [*row, hashlib.sha256(written).hexdigest()]
            place += size
        texts_of = np.repeat(np.array(found), n_a)

        def linked() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            partners = in_b[group_a]
            before = np.cumsum(partners) - partners
            cuts = np.unique(np.searchsorted(before, np.arange(0, before[-1] + 1, RUN_LINKS)))
            for x, y in zip(cuts, [*cuts[1:], len(a)]):
                n = partners[x:y]
                nth = np.arange(n.sum()) - np.repeat(before[x:y] - before[x], n)
                partner = b[np.repeat(from_b[group_a[x:y]], n) + nth]
                yield np.repeat(a[x:y], n) * len(self.bytes_b) + partner, np.repeat(texts_of[x:y], n)

        return report, linked()


@lru_cache(maxsize=1)
def aligner(spec: str, model: bytes) -> Aligner:
    """One aligner per worker process."""
    return Aligner(spec, model)


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers, all lowest bytes first, compressed."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: type = np.uint32) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_pairs(pairs: np.ndarray) -> bytes:
    """Rising numbers as the steps between them."""
    return packed(np.diff(pairs.astype(np.uint64), prepend=np.uint64(0)))


def unpacked_pairs(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a sorted array's value differs from the one before."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)


class Run:
    """Records of pair and document that a task holds until it writes them."""

    def __init__(self):
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.docs = self.links = 0

    def add(self, pairs: np.ndarray, docs: np.ndarray) -> None:
        keys, counts = np.unique(pairs.astype(np.uint64) << np.uint64(DOC_BITS) | (docs + self.docs).astype(np.uint64),
                                 return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.links += len(keys)

    def parts(self, size_b: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        """Per part: its pairs in rising order, the documents that hold each,
        their numbers and how often each holds the pair."""
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        once = _starts(keys)  # a document's links may have come in two slices
        keys, counts = keys[once], np.add.reduceat(counts, once).astype(np.uint32)
        pairs, docs = keys >> np.uint64(DOC_BITS), (keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.uint32)
        part = pairs // np.uint64(size_b) % np.uint64(PARTS)
        for k in range(PARTS):
            mine = part == k
            if mine.any():
                first = _starts(pairs[mine])
                yield (k, packed_pairs(pairs[mine][first]), packed(np.diff(first, append=mine.sum()).astype(np.uint32)),
                       packed(docs[mine]), packed(counts[mine]))


def write_runs(docs: DataFrame, path: str, spec: str, model: bytes, key: str = "doc_id", text: str = "text") -> None:
    """Align every text; write a row per document and the runs of records."""
    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[t])
                        for n, t in (f.split() for f in _RUNS.split(", "))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, number, run = aligner(spec, model), TaskContext.get().partitionId() << 20, Run()

        def ended() -> Iterator[pa.RecordBatch]:
            if run.links:
                for part in run.parts(len(tool.bytes_b)):
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(["run", "part", "pairs", "held", "docs", "repeats"], [number, *part]))], schema)

        for keys, texts in _slices(batches):
            if run.links >= RUN_LINKS or run.docs + len(keys) > 1 << DOC_BITS:
                yield from ended()
                run, number = Run(), number + 1
            report, links = tool.align(texts)
            for pairs, at in links:
                run.add(pairs, at)
            first = (number << DOC_BITS) + run.docs
            run.docs += len(keys)
            columns = [range(first, first + len(keys)), keys, *zip(*report)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)]
                + [pa.nulls(len(keys), f.type) for f in list(schema)[len(columns):]], schema=schema)
        yield from ended()

    (docs.select(column(key).cast("long").alias("key"), column(text).cast("string").alias("text"))
     .mapInArrow(apply, _RUNS).write.option("compression", "none").parquet(path))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Keys and texts of about SLICE_CHARS characters at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 1
            if size > SLICE_CHARS:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _entries(pairs: bytes, held: bytes) -> Iterator[tuple[int, int]]:
    pairs, held = unpacked_pairs(pairs), unpacked(held)
    for k in range(0, len(pairs), 4096):
        yield from zip(pairs[k:k + 4096].tolist(), held[k:k + 4096].tolist())


def merge_runs(runs: DataFrame, into: int) -> DataFrame:
    """``part``, ``run``, ``pairs`` and ``held`` of runs merged into about
    ``into`` runs for each part."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (part, run), members in groupby(rows, itemgetter(0, 1)):
            pairs, held = array("Q"), array("L")
            for pair, more in heapq.merge(*[_entries(*m[2:]) for m in members]):
                if pairs and pairs[-1] == pair:
                    held[-1] += more
                else:
                    pairs.append(pair)
                    held.append(more)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "run": pa.array([run], pa.int64()),
                "pairs": [packed_pairs(np.array(pairs, np.uint64))], "held": [packed(np.array(held, np.uint32))]})

    return (runs.select("part", F.pmod(F.xxhash64("run"), F.lit(into)).alias("run"), "pairs", "held")
            .repartition("part", "run").sortWithinPartitions("part", "run")
            .mapInArrow(apply, "part int, run long, pairs binary, held binary"))


def _shares(size_b: int):
    """What the documents of each run get: the links whose pair is among the
    most frequent of its first id, and the sum of all links' counts."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            for row in range(batch.num_rows):
                run, pairs, held, docs, repeats, all_pairs, all_held = (c[row].as_py() for c in batch.columns)
                if known != all_pairs:
                    known, every, total = all_pairs, unpacked_pairs(all_pairs), unpacked(all_held).astype(np.int64)
                    side = every // np.uint64(size_b)
                    first = _starts(side)
                    top = np.repeat(np.maximum.reduceat(total, first), np.diff(first, append=len(side)))
                    best = total == top
                at = np.repeat(np.searchsorted(every, unpacked_pairs(pairs)), unpacked(held))
                docs, repeats = unpacked(docs), unpacked(repeats).astype(np.int64)
                order = np.argsort(docs, kind="stable")
                first = _starts(docs[order])
                yield pa.RecordBatch.from_arrays([
                    pa.array((run << DOC_BITS) + docs[order][first].astype(np.int64)),
                    pa.array(np.add.reduceat((repeats * best[at])[order], first)),
                    pa.array(np.add.reduceat((repeats * total[at])[order], first))], ["place", "best", "total"])

    return apply


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): tokens of both tokenizers, groups,
    links, ``n_best``, ``count_sum`` and the digest of its groups.

    A link's count is the number of documents that hold its two ids linked;
    ``n_best`` are the links whose count is the highest of their first id,
    ``count_sum`` adds up all. Null and empty texts, and those whose bytes a
    tokenizer changes, have no tokens: zeros and an empty digest. Repeated rows
    and null ids each count as a document; an empty table gives no rows.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        spec, model = f.read(), g.read()
    size_b = SentencePieceProcessor(model_proto=model).get_piece_size()
    write_runs(docs, path, spec, model)
    written = spark.read.parquet(path)
    runs = written.where("run is not null")

    left = n_runs = runs.agg(F.countDistinct("run")).first()[0]
    counts = runs
    while True:
        left = -(-left // FAN_IN)
        counts = merge_runs(counts, max(left, 1))
        if left <= 1:
            break
    # Every FAN_IN runs of a part meet a copy of its counts.
    deals = max(-(-n_runs // FAN_IN), 1)
    counts = counts.select("part", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"),
                           F.col("pairs").alias("all_pairs"), F.col("held").alias("all_held"))
    shares = (runs.withColumn("deal", F.pmod(F.xxhash64("run"), F.lit(deals)).cast("int"))
              .join(counts, ["part", "deal"])
              .select("run", "pairs", "held", "docs", "repeats", "all_pairs", "all_held")
              .mapInArrow(_shares(size_b), "place long, best long, total long")
              .groupBy("place").agg(F.sum("best").alias("best"), F.sum("total").alias("total")))
    none = F.lit(0).cast("long")
    return (written.where("place is not null").join(shares, "place", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("best", none).alias("n_best"),
                    F.coalesce("total", none).alias("count_sum"), "groups_sha256"))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                       model_file: str | None = None) -> DataFrame:
    """Token alignment of all documents; the tokenizers are ``byte_bpe_50k.json``
    and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless files are given."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(load_table(spark, tables_dir, "documents"), tokenizer_file, model_file)
