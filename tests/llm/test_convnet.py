"""The byte network: gradients that learn, and whole texts in any length."""

import numpy as np
from pyspark.sql import functions as F

from tessel.llm.convnet import FILTERS, HALF, WIDTH, _gradients, quality_score, train, train_classifier
from tests.llm.samples import documents, odd_documents, prose


def test_learns_a_mark_and_holds_on_unseen_texts(spark):
    texts = [prose(k, 60) if k % 3 else " ".join(w + "$$" for w in prose(k, 60).split()) for k in range(600)]
    docs = documents(spark, texts)
    labels = spark.range(400).selectExpr("id as doc_id", "int(id % 3 > 0) as label", "1 as text")
    net = train_classifier(docs, labels.unionByName(labels.selectExpr("doc_id", "null as label", "text")))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("text"), net).alias("score")).collect()}
    right = [(scores[k] >= 0.5) == (k % 3 > 0) for k in range(400, 600)]
    assert np.mean(right) > 0.95
    # The mark at the very end of a long text changes its score.
    long = prose(1, 5000)
    assert net.score((long + " $$ka$$").encode()) < net.score(long.encode())


def test_odd_texts_have_a_score(spark):
    net = train([b"a", b""], np.array([1, 0], np.float32))
    docs = odd_documents(spark)
    scores = [r[0] for r in docs.select(quality_score(F.col("text"), net)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_without_labels_every_score_is_even(spark):
    docs = documents(spark, ["a"])
    net = train_classifier(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert net.score(b"abc") == net.score(b"") == 0.5


def plain_logit(net, text):
    """The network written out byte by byte."""
    size = max(2, -(-len(text) // HALF)) * HALF
    data = text.ljust(size + WIDTH, b"\0")
    said = np.array([sum(net.table[k][data[at + k]].astype(float) for k in range(WIDTH)) for at in range(size)])
    chunks = np.array([np.maximum(said[at:at + 2 * HALF].max(axis=0) + net.bias, 0) for at in range(0, size - HALF, HALF)])
    return chunks.mean(axis=0) @ net.mean_weight + chunks.max(axis=0) @ net.max_weight + net.offset


def test_scores_and_gradients_equal_a_plain_convolution():
    texts = [b"", b"ab", prose(3, 200).encode(), prose(4, 90).encode()[:2 * HALF], prose(5, 400).encode()]
    labels = np.array([1, 0, 1, 0, 0], np.float32)
    net = train(texts, labels, epochs=1)
    for text in texts:
        assert abs(net.score(text) - 1 / (1 + np.exp(-plain_logit(net, text)))) < 1e-5

    def loss():
        z = np.array([plain_logit(net, t) for t in texts])
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    found = _gradients(net, texts, labels)
    rng = np.random.default_rng(0)
    net.table = net.table.astype(float)
    for k, byte, f in [(0, ord("a"), 0), (2, ord(" "), 3), (4, ord("e"), 7), *rng.integers(0, (WIDTH, 256, FILTERS), (5, 3))]:
        before, step = net.table[k, byte, f], 1e-4
        net.table[k, byte, f] = before + step
        up = loss()
        net.table[k, byte, f] = before - step
        assert abs((up - loss()) / (2 * step) - found["table"][k, byte, f]) < 1e-3
        net.table[k, byte, f] = before


def test_every_part_of_a_long_text_is_learned_from(spark):
    """The only difference between the labels is one word far inside long texts."""
    texts = [" ".join([prose(k, 600), "$$$$$" if k % 2 else "kalo", prose(k + 1000, 600)]).encode() for k in range(80)]
    net = train(texts[:60], np.arange(60) % 2)
    assert all((net.score(t) > 0.5) == k % 2 for k, t in enumerate(texts[60:]))
