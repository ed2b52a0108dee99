"""Token alignment against plain counting over all documents."""

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessel.llm import alignment
from tessel.llm.alignment import align_tokenizers, byte_level_alphabet, packed, packed_pairs, unpacked, unpacked_pairs
from tessel.llm.tokens import default_tokenizer
from tests.llm.samples import documents, odd_documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plainly_aligned(rows):
    words, pieces, alphabet = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=MODEL), byte_level_alphabet()
    words.encode_special_tokens = True

    def links_of(text):
        if not text:
            return None
        a, b = words.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
        side_a = [bytes(alphabet[c] for c in words.id_to_token(k)) for k in a]
        side_b = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
                  else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not b"".join(side_a) == b"".join(side_b) == f" {text}".encode():
            return None
        groups, group, at, k = [], ([], []), [0, 0], 0
        for i, token in zip(a, side_a):
            group[0].append(i)
            at[0] += len(token)
            while at[1] < at[0]:
                group[1].append(b[k])
                at[1] += len(side_b[k])
                k += 1
            if at[0] == at[1]:
                groups.append(group)
                group = ([], [])
        return len(a), len(b), groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])

    found = [(k, links_of(text)) for k, text in rows]
    held = Counter(pair for _, f in found if f for pair in f[3])
    top = {}
    for (a, _), n in held.items():
        top[a] = max(top.get(a, 0), n)
    out = []
    for k, f in found:
        if f:
            n_a, n_b, groups, links = f
            text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            out.append((k, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == top[p[0]]),
                        sum(n * held[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest()))
        else:
            out.append((k, 0, 0, 0, 0, 0, 0, ""))
    return sorted(out, key=repr)


def aligned(docs):
    return sorted((tuple(r) for r in align_tokenizers(docs, default_tokenizer(), MODEL).collect()), key=repr)


def test_odd_texts_repeats_and_nulls(spark):
    docs = odd_documents(spark)
    assert aligned(docs) == plainly_aligned(docs.select("doc_id", "text").collect())


def test_counts_do_not_depend_on_runs(spark, monkeypatch):
    """Twenty runs, merged two at a time in several passes, count the same."""
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    texts = [prose(k, 40) + " 中文, naïve <|endoftext|>" for k in range(60)] + [prose(3, 40)] * 5
    docs = documents(spark, texts)
    assert aligned(docs.repartition(20)) == plainly_aligned(docs.select("doc_id", "text").collect())


def test_no_rows(spark):
    assert aligned(documents(spark, [])) == []


def test_packing_round_trip():
    for numbers in ([], [0], [5, 1, 2**32 - 1]):
        assert unpacked(packed(np.array(numbers, np.uint32))).tolist() == numbers
    assert unpacked_pairs(packed_pairs(np.array([3, 9, 2**50], np.uint64))).tolist() == [3, 9, 2**50]
