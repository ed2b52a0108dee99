"""Quality rules against a plain reading of the counts, and the vote model."""

import re
from collections import Counter

from tessel.llm.quality import fit_votes, judge_quality, keep_good_documents
from tests.llm.samples import documents, odd_documents, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_reading(spark):
    line = prose(3, 12)
    docs = odd_documents(spark).unionByName(documents(spark, [
        f"{line}\n{line} \n{line}\n\n", f"{prose(4, 9)} {line} {prose(5, 7)} {line} {line}", "a | b <c> #"]))
    for r in judge_quality(docs, ["text"]).collect():
        s = r.stats
        got = (s.word.n_words, s.word.word_chars, s.n_symbols, s.line.n_dup_lines, s.word.n_repeat_words)
        assert got == counts(r.row.text)
        assert r.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])
        assert not (r.base_failed and r.kept)


def test_faulty_texts_go_and_clean_ones_stay(spark):
    clean = [prose(k, 80 + k) for k in range(60)]
    noisy = [" ".join(w + "***" for w in prose(100 + k, 80).split()) for k in range(6)]
    loud = [" ".join(w.upper() + "!!" for w in prose(200 + k, 80).split()) for k in range(6)]
    docs = documents(spark, clean + noisy + loud)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_no_documents(spark):
    assert keep_good_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_a_rule_that_disagrees_with_the_others_loses_weight():
    votes = {(1, 1, 1): 700, (1, 1, -1): 300, (-1, -1, 1): 70, (-1, -1, -1): 30}
    model = fit_votes(votes, 3)
    assert model.p_good((1, 1, -1)) > 0.5 > model.p_good((-1, -1, 1))
    assert 0 < fit_votes({}, 2).p_good((1, 0)) < 1
