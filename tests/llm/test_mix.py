"""Targets, the plan and the mixed rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.llm.common import stored
from tessel.llm.mix import document_mix, mix_documents, mixed_words, plan_mix, shards_of, source_targets
from tests.llm.samples import documents, odd_documents, prose


def test_targets_share_by_weight_up_to_twice_the_size():
    assert source_targets({"b": 100, "a": 100}) == pytest.approx({"a": 200, "b": 100})
    assert source_targets({"a": 10, "b": 1000, None: 1000}) == pytest.approx({"a": 20, "b": 2995 * 2 / 3, None: 2995 / 3}, rel=0.01)
    assert source_targets({"a": 0}) == {"a": 0}
    assert source_targets({}) == {}


def test_the_mix_follows_the_plan(spark):
    docs = documents(spark, [prose(k, 20 + k % 30) for k in range(300)])
    plan = plan_mix(docs, block_words=500).collect()
    for source in ("s0", "s1", "s2"):
        rows = [r for r in plan if r.row.source == source]
        assert sum(r.size for r in rows) == rows[0].source_size
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 50
    assert max(r.copies for r in plan) <= 2
    mixed = mix_documents(docs, shard_words=1000, block_words=500)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.row.doc_id: r.copies for r in plan if r.copies})
    again = plan_mix(docs.repartition(7), block_words=500).collect()
    assert {r.row.doc_id: r.copies for r in again} == {r.row.doc_id: r.copies for r in plan}


def test_every_block_gets_one_shard_of_even_size():
    quota = (50, 7, 0, 23)
    source = np.repeat(np.arange(4), quota)
    draw = np.concatenate([np.arange(q) for q in quota])
    shards = shards_of(source, draw, quota, 8, 3)
    assert Counter(shards.tolist()) == {k: 10 for k in range(8)}
    order = np.random.default_rng(0).permutation(len(draw))
    assert (shards_of(source[order], draw[order], quota, 8, 3) == shards[order]).all()


def test_every_shard_holds_every_source_near_its_share(spark):
    sources = [f"s{k:02}" for k in range(20) for _ in range(150 + 40 * k)]
    docs = documents(spark, [prose(k % 97, 20) for k in range(len(sources))], sources)
    mix = mix_documents(docs, shard_words=25_000).select("source", F.spark_partition_id().alias("shard"), F.lit(20).alias("n"))
    words = {(r.source, r.shard): r.words for r in mix.groupBy("source", "shard").agg(F.sum("n").alias("words")).collect()}
    shards = {s for _, s in words}
    assert len(shards) > 3
    for source in set(sources):
        taken = [words.get((source, s), 0) for s in shards]
        assert min(taken) > 0.4 * sum(taken) / len(shards) and max(taken) < 1.9 * sum(taken) / len(shards)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert plan_mix(docs).count() == docs.count()
    mixed = mix_documents(docs).collect()
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in docs.collect()}
    assert plan_mix(docs.limit(0)).count() == mix_documents(docs.limit(0)).count() == 0


def test_words_are_counted_in_a_mix_that_was_made(spark, scratch, monkeypatch):
    made = []
    monkeypatch.setattr("tessel.llm.mix.stored", lambda df, name, **o: made.append(stored(df, name, **o)) or made[-1])
    documents(spark, [prose(k, 20 + k % 30) for k in range(90)]).write.parquet(f"{scratch}/documents.parquet")
    taken = {r.doc_id: r.taken for r in document_mix(spark, scratch).collect()}
    mixes = [df for df in made if "text" in df.columns]
    assert len(mixes) == 1
    words = Counter()
    for r in mixes[0].collect():
        words[r.doc_id] += len(r.text.split())
    assert taken == {k: words[k] for k in range(90)}


def test_counted_words_equal_the_plan_for_odd_rows(spark):
    docs = odd_documents(spark)
    plan = Counter((r.row.doc_id, r.size, r.source_size, r.target, r.copies * r.size) for r in plan_mix(docs).collect())
    assert Counter(map(tuple, mixed_words(docs).collect())) == plan
    assert mixed_words(docs.limit(0)).count() == 0
