"""Benchmark items in documents, as they are and with other values."""

import pytest

from tessel.llm.decontaminate import drop_leaking_documents, find_leaks
from tests.llm.samples import documents, odd_documents, prose

# A question made up for the test.
QUESTION = ("A farm sold 12 crates of apples and Anna carried 12 crates to the market while Ben rode 30 km home "
            "with 4 empty crates, so how many crates are left at the farm when Anna is back")


def items(spark, *texts):
    return spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "item_id long, text string")


def leaking(spark, docs, benchmark):
    kept = {r.doc_id for r in drop_leaking_documents(docs, benchmark).collect()}
    return {r.doc_id for r in docs.collect()} - kept


def test_copies_with_other_values_are_caught(spark):
    changed = QUESTION.replace("12", "75").replace("30", "8").replace("Anna", "Zoe").replace("km", "miles")
    mixed = QUESTION.replace("12 crates of", "75 crates of").replace("and Anna", "and Zoe")  # values that don't fit together
    docs = documents(spark, [f"{prose(1, 90)} {QUESTION} {prose(2, 40)}", f"{prose(3, 9)}\n{changed}", prose(4, 300),
                             " ".join(QUESTION.split()[:12]), f"{prose(5, 30)} {mixed}"])
    assert leaking(spark, docs, items(spark, prose(9, 30), QUESTION)) == {0, 1}


def test_one_value_out_of_step_costs_only_its_own_windows(spark):
    once = QUESTION.replace("12 crates of", "75 crates of")  # 30 of 34 windows are the question's own
    docs = documents(spark, [f"{prose(1, 90)} {once} {prose(2, 40)}", prose(4, 300)])
    leaks = find_leaks(docs, items(spark, QUESTION)).collect()
    assert [round(r.coverage * 34) for r in leaks] == [30]
    # All values are new, and the two that were equal now differ.
    apart = f"{prose(7, 40)} 12 {prose(8, 12)} 12 {prose(9, 40)}"
    other = apart.replace(" 12 ", " 75 ", 1).replace(" 12 ", " 31 ")
    assert leaking(spark, documents(spark, [other]), items(spark, apart)) == {0}


def test_short_items_are_found_word_for_word(spark):
    docs = documents(spark, [f"{prose(1, 90)} Name four Baltic rivers, {prose(2, 40)}", f"{prose(3, 60)} name four",
                             f"{prose(4, 30)} name seven Baltic rivers", "Name four Baltic rivers", "four"])
    short = items(spark, "Name four Baltic rivers", "12 km", "  ?")
    assert {(r.item, r.coverage) for r in find_leaks(docs, short).collect()} == {(0, 1.0)}
    assert leaking(spark, docs, short) == {0, 3}


def plain_windows(text, n=5):
    words = text.lower().replace(".", "").split()
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}


@pytest.mark.parametrize("most", [1 << 21, 0])
def test_coverage_equals_plain_counting(spark, monkeypatch, most):
    """Without numbers, names and units, a window is five words; broadcast or not."""
    monkeypatch.setattr("tessel.llm.decontaminate.BROADCAST_WINDOWS", most)
    asked = [prose(k, 30).lower().replace(".", "") for k in range(12)]
    texts = []
    for k in range(60):  # items cut short by up to half, some with a word changed
        words = asked[k % 12].split()[k % 16:]
        words[len(words) // 2] = "changed" if k % 3 else words[len(words) // 2]
        texts.append(f"{prose(100 + k, 40).lower()} {' '.join(words)} {prose(200 + k, 20).lower()}".replace(".", ""))
    want = {(k, i): len(plain_windows(t) & plain_windows(a)) / len(plain_windows(a)) for k, t in enumerate(texts) for i, a in enumerate(asked)}
    docs = documents(spark, texts)
    found = find_leaks(docs, items(spark, *asked)).join(docs.selectExpr("xxhash64(text) h1", "doc_id"), "h1").collect()
    assert {(r.doc_id, r.item): round(r.coverage, 6) for r in found} == {k: round(c, 6) for k, c in want.items() if c >= 0.8}


def test_odd_rows_and_items(spark):
    docs = odd_documents(spark)
    odd = items(spark, None, "", "one two", prose(2, 60), prose(2, 60))
    leaks = find_leaks(docs, odd).collect()
    assert {r.item for r in leaks} == {3, 4}
    kept = drop_leaking_documents(docs, odd)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert drop_leaking_documents(docs, odd.limit(0)).count() == docs.count()
    assert drop_leaking_documents(docs.limit(0), odd).count() == 0
