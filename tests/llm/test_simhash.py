"""Fingerprints and their components against comparing all pairs."""

import random

import numpy as np
import xxhash

from tessel.llm.components import connected_components
from tessel.llm.simhash import drop_near_copies, fingerprint, fingerprint_components, link_near_copies
from tests.llm.samples import documents, odd_documents, prose


def test_fingerprint_by_its_definition():
    for text, shingles in (("A  b\nC d", [b"a b c", b"b c d"]), ("É x", ["É x".encode()]), ("a a a a", [b"a a a"] * 2)):
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert fingerprint(text, 3) == want
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def smallest(codes, max_bits):
    root = {c: c for c in codes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in codes:
        for b in codes:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {c: find(c) for c in codes}


def test_components_match_all_pairs_with_hot_groups_in_cells(spark):
    rng = random.Random(7)
    codes = {0, -1}
    for centre in (rng.getrandbits(64) for _ in range(40)):
        for _ in range(rng.choice((1, 12))):
            code = centre
            for _ in range(rng.randint(0, 4)):
                code ^= 1 << rng.randrange(64)
            codes.add(int(np.uint64(code).astype(np.int64)))
    prints = spark.createDataFrame([(c,) for c in codes for _ in range(2)], "fingerprint long")
    got = {r.fingerprint: r.component for r in fingerprint_components(prints, 3).collect()}
    assert got == smallest(codes, 3)
    # The same when a group may hold two rows at a time.
    from tessel.llm.simhash import near_fingerprints
    links = near_fingerprints(prints.distinct(), 3, cell_rows=2)
    tied = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {c: tied.get(c, c) for c in codes} == got


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 400)
    copy = base.replace(" ", "  ", 5)
    docs = documents(spark, [prose(2, 50), base, copy, base.upper(), prose(3, 60)])
    linked = {r.doc_id: r.component_id for r in link_near_copies(docs).collect()}
    assert linked == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    linked = link_near_copies(docs).collect()
    assert len(linked) == docs.count()
    assert {r.component_id for r in linked if r.fingerprint == 0} == {0}
    kept = [r.doc_id for r in drop_near_copies(docs).collect()]
    assert kept.count(None) == 1 and 0 in kept and kept.count(3) == kept.count(9) == 1
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {(r.node, r.component) for r in connected_components(links, "a", "b").collect()} == {(k, 0) for k in range(1, 200)}
