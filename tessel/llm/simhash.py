"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has a bit set where over half of its shingles' hashes
have it set, so similar texts get fingerprints that differ in few bits. Two
fingerprints within ``max_bits`` of each other must agree on one of
``max_bits + 1`` blocks of bits, which deals them into groups. Within a group
the fingerprints are sorted by their rank in the reflected Gray code. Codes
that share their leading bits then stand together and form a tree: an upper
node holds the pattern that all codes below it share, and a pair of nodes is
dropped with everything below it once its patterns differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import column, stored
from tessel.llm.components import connected_components, into_cells
from tessel.sources.tables import load_table

BITS = 64
#: Seed of the shingle hash.
SEED = 42
#: Node pairs examined at a time.
PAIR_BLOCK = 1 << 21


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII blanks only
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    count = len(words) - n + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit column; 0 for no words."""
    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))

    return apply(text)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the reflected Gray code (as signed 64 bits)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def linked_rows(group: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of a group within ``max_bits`` of each other.

    ``codes`` are distinct within their group and sorted by group and Gray
    rank. The links form stars with the same components as all close pairs.
    """
    n = len(codes)
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    shifts = [np.uint64(s) for s in range(BITS - 8, -1, -8)]
    top = np.flatnonzero(new_group)
    starts = [top]
    for s in shifts:
        prefix = codes >> s
        starts.append(np.flatnonzero(new_group | np.concatenate([[True], prefix[1:] != prefix[:-1]])))
    # Of each node, the first child on the next level; one more entry ends the last.
    children = [np.searchsorted(below, np.append(above, n)) for above, below in zip(starts, starts[1:])]
    label = np.arange(n)
    work = [(0, np.arange(len(top)), np.arange(len(top)), np.zeros(len(top), np.uint8))]
    while work:
        level, a, b, bits = work.pop()
        if level == len(shifts):
            _join(label, starts[level][a], starts[level][b])
            continue
        first = children[level]
        size = (first[a + 1] - first[a]) * (first[b + 1] - first[b])
        end = int(np.searchsorted(np.cumsum(size), PAIR_BLOCK)) + 1
        if end < len(a):
            work.append((level, a[end:], b[end:], bits[end:]))
            a, b, bits, size = a[:end], b[:end], bits[:end], size[:end]
        pair = np.repeat(np.arange(len(a)), size)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
        wide = (first[b + 1] - first[b])[pair]
        i, j = first[a][pair] + at // wide, first[b][pair] + at % wide
        below = starts[level + 1]
        apart = bits[pair] + np.bitwise_count((codes[below[i]] ^ codes[below[j]]) >> shifts[level] & np.uint64(255))
        # The last level holds single codes: there a node need not meet itself.
        near = (apart <= max_bits) & ((i < j) if level + 1 == len(shifts) else (i <= j))
        if near.any():
            work.append((level + 1, i[near], j[near], apart[near]))
    tied = np.flatnonzero(label != np.arange(n))
    return tied, label[tied]


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the components of each pair; ``label`` keeps each row's smallest."""
    while True:
        a, b = label[i], label[j]
        open_ = a != b
        if not open_.any():
            return
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def near_fingerprints(codes: DataFrame, max_bits: int, cell_rows: int = 1 << 16) -> DataFrame:
    """``a`` and ``b``: links that connect all codes within ``max_bits``.

    ``codes`` has one distinct code per row in column ``fingerprint``.
    """
    edges = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    blocks = F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))])
    dealt = codes.select("fingerprint", F.inline(blocks))
    placed = into_cells(dealt.select(F.xxhash64("block", "bits").alias("key"), "fingerprint"), "fingerprint", cell_rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, code = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(cell, code):
            i, j = linked_rows(cell, code.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(code[i]), pa.array(code[j])], ["a", "b"])

        for batch in batches:
            cell = np.concatenate([cell, batch["cell"].to_numpy()])
            code = np.concatenate([code, batch["fingerprint"].to_numpy()])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if whole:
                yield links(cell[:whole], code[:whole])
                cell, code = cell[whole:], code[whole:]
        if len(cell):
            yield links(cell, code)

    return (placed.repartition("cell")
            .sortWithinPartitions("cell", gray_rank(F.col("fingerprint")))
            .mapInArrow(search, "a long, b long"))


def fingerprint_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``component`` (its smallest reachable fingerprint)
    for every distinct fingerprint of ``prints``."""
    codes = prints.select("fingerprint").distinct()
    ties = connected_components(near_fingerprints(codes, max_bits), "a", "b")
    return codes.join(ties.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def link_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key reachable
    over links of at most ``max_bits`` differing bits, for every row.

    Null and empty texts have fingerprint zero and are linked like any other.
    Null keys are passed over when the smallest is sought; repeated rows come
    out repeated.
    """
    prints = stored(docs.select(column(key).alias("key"), fingerprints(column(text), shingle_words)
                                .alias("fingerprint")), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = stored(fingerprint_components(firsts, max_bits).join(firsts, "fingerprint"), "groups")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of linked documents, columns unchanged: the one
    with the smallest key, nulls last, then by a hash of the row.

    Documents without a word count as copies of each other. Of rows that are
    equal in every column one stays at most.
    """
    own = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"))
    # 128 bits stand for a row, so its text is needed again only if it stays.
    own = own.select("row", F.xxhash64("row").alias("h1"), F.xxhash64(F.lit(1), "row").alias("h2"))
    prints = stored(own.select(F.col("row").getField(key).alias("key"), "h1", "h2", fingerprints(
        F.col("row").getField(text), shingle_words).alias("fingerprint")), "fingerprints")
    rank = F.struct(F.col("key").isNull().alias("none"), "key", "h1", "h2")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(rank).alias("first")), "firsts")
    kept = (fingerprint_components(firsts, max_bits).join(firsts, "fingerprint")
            .groupBy("component").agg(F.min("first").alias("first")).select("first.h1", "first.h2"))
    return own.join(kept, ["h1", "h2"], "left_semi").dropDuplicates(["h1", "h2"]).select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    linked = link_near_copies(load_table(spark, tables_dir, "documents"))
    return linked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
