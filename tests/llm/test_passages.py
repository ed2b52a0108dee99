"""Repeated passages: planted ones are found, and compared as all pairs would be."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tessel.llm.passages import BANDS, REACH, _sharing, connect, cuts, find_repeats, shingles, similar, split_words
from tests.llm.samples import documents, odd_documents, prose


def test_cuts_leave_no_long_gap_and_follow_the_words():
    text = prose(8, 3000)
    at = cuts(shingles(split_words(text)[0]))
    assert np.diff(at).max() <= REACH
    later = cuts(shingles(split_words(prose(9, 100) + " " + text)[0])) - 100
    assert set(at[at > REACH]) <= set(later)


def test_links_connect_the_same_paragraphs_as_all_pairs():
    rng = random.Random(4)
    for size in (3, 40, 150):
        bases = [rng.sample(range(400), rng.randint(5, 40)) for _ in range(size // 8 + 1)]
        cell = []
        for k in range(size):  # edited copies of a few sets, in chains too
            values = set(rng.choice(bases if rng.random() < 0.5 or not cell else [list(c[1]) for c in cell]))
            for _ in range(rng.randrange(4)):
                values.discard(rng.choice(sorted(values)))
                values.add(rng.randrange(400))
            cell.append((k, frozenset(values)))

        def groups(links):
            of = {k: {k} for k in range(size)}
            for a, b in links:
                both = of[a] | of[b]
                for k in both:
                    of[k] = both
            return of

        every = [(a, b) for a, x in cell for b, y in cell if a < b and similar(x, y)]
        links = connect(cell)
        assert groups(links) == groups(every) and len(links) < size
        assert {tuple(sorted(x)) for x in links} <= set(every)


def test_rows_that_share_a_band_are_kept_once():
    rng = random.Random(3)
    rows = sorted((8 * rng.randrange(12) + b, rng.randrange(3), doc, 0, 9) for doc in range(40) for b in (0, 1, BANDS))
    names = ["band", "same", "doc", "at", "size"]
    table = pa.table(dict(zip(names, zip(*rows))))
    contents = {r[0]: {s for b, s, *_ in rows if b == r[0]} for r in rows}
    copies = Counter(r[:2] for r in rows)
    kinds = {min(r for r in rows if r[:2] == k) for k in copies if len(contents[k[0]]) > 1}
    repeated = {r for r in rows if copies[r[:2]] > 1 and r[0] % 8 in (0, BANDS)}
    for size in (1, 2, 7, len(rows)):
        found = [tuple(r.values()) for b in _sharing(iter(table.to_batches(max_chunksize=size))) for r in b.to_pylist()]
        assert sorted(r[:5] for r in found if r[5]) == sorted(kinds)
        assert {r[:5] for r in found} == kinds | repeated
    assert not list(_sharing(iter([])))


def test_every_passage_of_51_words_is_found(spark):
    passages = [" ".join(prose(500 + k, 80).split()[:51]) for k in range(20)]
    texts = [prose(k, 150) for k in range(30)]
    for k in range(40):
        words = prose(100 + k, 120).split()
        texts.append(" ".join(words[:k]) + " " + passages[k % 20] + " " + " ".join(words[k:]))
    found = find_repeats(documents(spark, texts)).collect()
    assert {r.doc: r.kept_in for r in found} == {50 + k: [30 + k] for k in range(20)}
    for r in found:
        start = r.doc - 30  # words before the passage
        assert start <= r.start and r.start + r.words <= start + 51


def test_edited_copies_are_linked_and_hot_groups_split(spark):
    line = prose(77, 60).split()
    texts = []
    for k in range(40):
        words = list(line)
        words[k % 5 * 2] = f"changed{k}"
        texts.append(" ".join(words) + " " + prose(300 + k, 30))
    for size in (1 << 12, 4):
        found = {r.doc for r in find_repeats(documents(spark, texts), cell_rows=size).collect()}
        assert found == set(range(1, 40))


def test_paragraphs_with_a_changed_word_in_the_middle_are_found_whole(spark):
    texts = []
    for k in range(60):
        words = prose(900 + k, 60).split()
        texts.append(" ".join(words))
        words[30] = "changed"
        texts.append(prose(2000 + k, 25) + "\n" + " ".join(words) + "\n" + prose(3000 + k, 25))
    docs = documents(spark, texts[::2] + texts[1::2])
    found = find_repeats(docs).collect()
    assert {r.doc: r.kept_in for r in found} == {60 + k: [k] for k in range(60)} and len(found) == 60
    for r in found:  # similar paragraphs at its ends may hold up to three words more
        assert 22 <= r.start <= 25 and 85 <= r.start + r.words <= 88


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert {r.doc for r in find_repeats(docs).collect()} == set()
    assert find_repeats(docs.limit(0)).count() == 0
