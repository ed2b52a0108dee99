"""Passages that repeat across documents, by MinHash banding of paragraphs.

Passages are often pasted into the middle of a line, so paragraphs are cut at
points that depend only on the words around them: a passage is then cut the
same way wherever it stands. Such paragraphs are short, and one changed word makes
them unlike; so whole lines are compared too. Paragraphs or lines that share a
band of their MinHash signature are compared by exact Jaccard similarity,
similar ones form clusters, and of each cluster all but the first occurrence
can be removed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.common import column, stored
from tessel.llm.components import connected_components, into_cells
from tessel.sources.tables import load_table

#: Words in a shingle, and the least similarity of two paragraphs.
SHINGLE, SIMILARITY = 5, 0.8
#: Every REACH shingles in a row hold a cut, so a passage of 50 words always
#: has 15 shingles or more between its outer cuts.
REACH = 16
#: Repeated paragraphs with fewer shingles between them are one passage.
GAP = 3
#: Shortest line, in shingles: with one word changed, shorter ones are below SIMILARITY.
SHORTEST_LINE = 9
#: Bands of one hash each: 0.96 of pairs at SIMILARITY share one, and a passage has several paragraphs.
BANDS = 2
#: The same for lines, which have no second chance: 0.9997 of pairs share one.
LINE_BANDS = 5
#: The lowest bits of a band's hash hold its number.
BAND_BITS = 7
#: Words that must repeat in a row to count as a passage.
PASSAGE_WORDS = 19

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(values: np.ndarray, k: int) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX[k]
    return (values ^ values >> np.uint64(29)) * _MIX[0]


def _rolling(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over each ``width`` (a power of two) values in a row."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def split_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, A-Z in lower case, and how many each line has."""
    by_line = [line.split() for line in (text or "").encode().lower().split(b"\n")]
    return list(chain.from_iterable(by_line)), np.fromiter(map(len, by_line), np.int64, len(by_line))


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of the word shingles."""
    if len(words) < SHINGLE:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    out = hashes[:n]
    for k in range(1, SHINGLE):
        out = _mixed(out, 1) + hashes[k:k + n]
    return _mixed(out, 2)


def cuts(values: np.ndarray) -> np.ndarray:
    """Where paragraphs begin: at the first shingle, and at each that is the
    least of REACH in a row."""
    if len(values) < REACH:
        return np.zeros(min(len(values), 1), np.int64)
    least = _rolling(np.minimum, values, REACH)
    edge = np.zeros(REACH - 1, np.uint64)
    most = _rolling(np.maximum, np.concatenate([edge, least, edge]), REACH)
    at = np.flatnonzero(most == values)
    return at if at[0] == 0 else np.concatenate([[0], at])


def lines(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First shingle and number of shingles of each line that is long enough,
    from the number of words in each."""
    size = words - SHINGLE + 1
    long = size >= SHORTEST_LINE
    return (np.cumsum(words) - words)[long], size[long]


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band of each paragraph and line."""
    number = np.arange(BANDS + LINE_BANDS, dtype=np.uint64)[:, None]
    salt = number * _MIX[2]
    for batch in batches:
        found: dict[slice, list[tuple]] = {slice(BANDS): [], slice(BANDS, None): []}  # paragraphs and lines
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words, in_line = split_words(text.as_py())
            values = shingles(words)
            start = cuts(values)
            if not len(start):
                continue
            pieces = start, np.diff(np.append(start, len(values)))
            values = np.append(values, np.uint64(0))  # the last end needs a place
            sums = _mixed(values, 0)
            for (bands, rows), (at, size) in zip(found.items(), (pieces, lines(in_line))):
                if len(at):
                    edges = np.empty(2 * len(at), np.int64)
                    edges[::2], edges[1::2] = at, at + size
                    least = np.minimum.reduceat(_mixed(values + salt[bands], 1), edges, axis=1)[:, ::2]
                    rows.append((least & ~np.uint64(BAND_BITS) | number[bands], np.add.reduceat(sums, edges)[::2], doc, at, size))
        for rows in found.values():
            if rows:
                keys, same, docs, at, size = zip(*rows)
                band = np.concatenate(keys, axis=1)
                each = (np.concatenate(same).view(np.int64), np.repeat(docs, [len(x) for x in at]),
                        np.concatenate(at), np.concatenate(size))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    (band.ravel().view(np.int64), *(np.tile(x, len(band)) for x in each)),
                    (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["band", "same", "doc", "at", "size"])


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What rows sorted by band, then content, share.

    Of a band with several contents, the first row of each has ``kind`` set.
    Equal contents meet in every band, so they are given for the first band alone.
    """
    held = single = None  # the last row, and the first of a band with one content so far
    opens, new = True, True  # whether the held row is the first of its band, and of its content
    for batch in chain(batches, [None]):
        rows = [t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None]
        if not rows:
            return
        table = pa.concat_tables(rows).combine_chunks()
        band, same = table["band"].to_numpy(), table["same"].to_numpy()
        in_band = band[1:] == band[:-1]
        equal = in_band & (same[1:] == same[:-1])
        first, fresh = np.append(opens, ~in_band), np.append(new, ~equal)
        done = len(band) - (batch is not None)  # the last row waits for its successor
        copied = ~fresh | np.append(equal, False)
        at = np.flatnonzero(fresh[:done])
        kind = fresh & ~first
        if len(at):
            if single is not None and kind[at[0]]:
                yield from single.append_column("kind", pa.array([True])).to_batches()
            single = table.slice(at[-1], 1) if first[at[-1]] else None
            kind[at[:-1]] |= kind[at[1:]] & first[at[:-1]]
        keep = kind | (copied & np.isin(band & BAND_BITS, (0, BANDS)))
        yield from (table.append_column("kind", pa.array(kind)).slice(0, done).filter(pa.array(keep[:done]))
                    .combine_chunks().to_batches())
        held, opens, new = table.slice(len(band) - 1), bool(first[-1]), bool(fresh[-1])


def similar(a: frozenset[int], b: frozenset[int]) -> bool:
    """Whether two sets of shingles have a Jaccard similarity of SIMILARITY or more."""
    small, large = sorted((len(a), len(b)))
    if small < SIMILARITY * large:  # too unlike in length
        return False
    both = len(a & b)
    return both >= SIMILARITY * (small + large - both)


def connect(cell: list[tuple[int, frozenset[int]]]) -> list[tuple[int, int]]:
    """Links that connect the similar ones of a cell's paragraphs, each given by
    its content hash and shingles.

    Two similar sets differ in few shingles. So with the shingles in one order,
    rare ones first, they share one among the first ``n - ceil(SIMILARITY * n) +
    1`` of each. Only paragraphs that do are compared, and of those none that
    are connected already.
    """
    held = Counter(chain.from_iterable(values for _, values in cell))
    group = list(range(len(cell)))
    holders: dict[int, dict[int, list[int]]] = defaultdict(dict)  # by shingle and group
    links = []

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    for k, (same, values) in enumerate(cell):
        first = len(values) - ceil(SIMILARITY * len(values) - 1e-9) + 1
        order = sorted(values, key=lambda v: (held[v], v))[:first]
        tried: set[int] = set()
        for v in order:
            for of, members in holders[v].items():
                for other in members:
                    if root(of) == root(k):
                        break
                    if other not in tried:
                        tried.add(other)
                        if similar(values, cell[other][1]):
                            links.append((same, cell[other][0]))
                            group[root(k)] = root(of)
        for v in order:
            holders[v].setdefault(root(k), []).append(k)
    return links


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar paragraphs of each cell, from rows sorted
    by cell."""
    rows = ((c, s, v) for b in batches for c, s, v in zip(*(b.column(k).to_pylist() for k in range(3))))
    made: list[tuple[int, int]] = []
    for _, cell in groupby(rows, key=itemgetter(0)):
        paragraphs = [(same, frozenset(values)) for _, same, values in cell]
        if len(paragraphs) == 2:  # most cells
            (a, mine), (b, theirs) = paragraphs
            made += [(a, b)] if similar(mine, theirs) else []
        else:
            made += connect(paragraphs)
        if len(made) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*made)], ["a", "b"])
            made = []
    if made:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*made)], ["a", "b"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the wanted paragraphs of each text."""
    for batch in batches:
        same, out = [], []
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            values = shingles(split_words(text.as_py())[0]).view(np.int64)
            for w in wanted:
                same.append(w["same"])
                out.append(values[w["at"]:w["at"] + w["size"]])
        yield pa.RecordBatch.from_arrays([pa.array(same, pa.int64()), pa.array(out, pa.list_(pa.int64()))], ["same", "values"])


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS,
                 cell_rows: int = 1 << 12) -> DataFrame:
    """Passages that an earlier document holds too: ``doc``, ``start`` and
    ``words`` (in words of the text), and ``kept_in``, the documents that hold
    the first occurrences of its paragraphs.

    Documents come in the order of ``key``, an integer; rows without one are
    left out, and rows with the same one count as one document. Null, empty
    and short texts hold no passage.
    """
    texts = docs.select(column(key).cast("long").alias("doc"), column(text).alias("text")).where("doc is not null")
    shared = stored(texts.mapInArrow(_paragraphs, "band long, same long, doc long, at int, size int")
                    .repartition("band").sortWithinPartitions("band", "same", "doc", "at").mapInArrow(
                        _sharing, "band long, same long, doc long, at int, size int, kind boolean"), "paragraphs")
    # One occurrence stands for all equal paragraphs of a band.
    kinds = shared.where("kind").select("band", "same", F.struct("doc", "at", "size").alias("first"))
    met = stored(into_cells(kinds.withColumnRenamed("band", "key"), "same", cell_rows), "cells")
    wanted = (met.select("same", "first.*").distinct().groupBy("doc")
              .agg(F.collect_list(F.struct("same", "at", "size")).alias("wanted")))
    contents = texts.join(wanted, "doc").select("text", "wanted").mapInArrow(_contents, "same long, values array<long>")
    links = (met.select("cell", "same").join(contents.dropDuplicates(["same"]), "same").select("cell", "same", "values")
             .repartition("cell").sortWithinPartitions("cell").mapInArrow(_similar, "a long, b long"))
    clusters = connected_components(links, "a", "b")
    places = (shared.select("same", "doc", "at", "size").distinct()
              .join(clusters.withColumnRenamed("node", "same"), "same", "left")
              .select(F.coalesce("component", "same").alias("cluster"), "doc", "at", "size"))
    first = places.groupBy("cluster").agg(F.min("doc").alias("first"))
    in_doc = Window.partitionBy("doc").orderBy("at", "size", "first")
    later = places.join(first, "cluster").where("doc > first").select("doc", "at", "size", "first")
    before = in_doc.rowsBetween(Window.unboundedPreceding, -1)  # a line holds paragraphs
    gap = F.col("at") - F.max(F.col("at") + F.col("size")).over(before)
    runs = (later.withColumn("gap", gap)
            .withColumn("run", F.sum(F.when(F.col("gap") < GAP, 0).otherwise(1)).over(in_doc)))
    return (runs.groupBy("doc", "run")
            .agg(F.min("at").alias("start"), F.max(F.col("at") + F.col("size")).alias("end"),
                 F.array_sort(F.collect_set("first")).alias("kept_in"))
            .select("doc", "start", (F.col("end") - F.col("start") + SHINGLE - 1).alias("words"), "kept_in")
            .where(F.col("words") >= passage_words))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that an earlier document holds too."""
    return find_repeats(load_table(spark, tables_dir, "documents")).withColumnRenamed("doc", "doc_id")
