"""Directly addressable codes and token stores: exact round trips."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import token_output
from tessel.llm.common import stored
from tessel.llm.mix import mix_documents
from tessel.llm.tokens import default_tokenizer, encoder, id_at, pack_ids, stored_documents, token_at, unpack_ids, write_tokens
from tests.llm.samples import ODD_TEXTS, documents, odd_documents, prose


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500))
@settings(deadline=None, max_examples=40)
def test_codes_round_trip_and_give_any_id(ids):
    levels = pack_ids(np.array(ids, np.uint32))
    assert unpack_ids(levels).tolist() == ids
    for k in {0, 7, 8, 511, 512, len(ids) - 1}:
        if 0 <= k < len(ids):
            assert id_at(levels, k) == ids[k]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(default_tokenizer())


@given(st.text(st.sampled_from(" \n\t ab'sB1.é<|>中"), max_size=40))
@settings(deadline=None, max_examples=400)
def test_word_by_word_equals_the_whole_text(plain, text):
    with open(default_tokenizer(), encoding="utf-8") as f:
        mine = encoder(f.read())
    assert np.frombuffer(mine.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert mine.encode("x <|endoftext|> y") == np.array(plain.encode("x <|endoftext|> y").ids, "<u4").tobytes()


def test_store_round_trip(spark, scratch, plain):
    texts = [prose(k, 50) for k in range(30)] + ODD_TEXTS
    path = os.path.join(scratch, "store")
    write_tokens(documents(spark, texts), path, default_tokenizer(), 2, segment_tokens=500)
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    start, want = 0, []
    for k, x in enumerate(ids):
        want.append((k, start, len(x), zlib.crc32(np.array(x, "<u4").tobytes())))
        start += len(x)
    assert sorted(map(tuple, stored_documents(spark, path).collect())) == want
    everything = [i for x in ids for i in x]
    for position in (0, 499, 1234, len(everything) - 1):
        assert token_at(spark, path, position) == everything[position]
    with pytest.raises(IndexError):
        token_at(spark, path, len(everything))


def test_repeated_and_missing_keys_and_no_rows(spark, scratch):
    docs = odd_documents(spark)
    write_tokens(docs, os.path.join(scratch, "odd"), default_tokenizer(), 2)
    assert stored_documents(spark, os.path.join(scratch, "odd")).count() == docs.count()
    write_tokens(docs.limit(0), os.path.join(scratch, "none"), default_tokenizer(), 2)
    assert stored_documents(spark, os.path.join(scratch, "none")).count() == 0


def test_a_mix_keeps_its_order(spark):
    docs = documents(spark, [prose(k, 30) for k in range(120)])
    mix = stored(mix_documents(docs, shard_words=500, block_words=100).repartition(3), "mix")
    files = sorted(mix.inputFiles())
    order = [r.doc_id for f in files for r in spark.read.parquet(f).coalesce(1).collect()]
    assert len(files) > 1 and len(order) > len(set(order))
    assert [r.doc_id for r in token_output(spark, mix, "").orderBy("start").collect()] == order
