"""Secret spans against Python's own search. All secrets are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tessel.llm.secrets import scan_secrets, span_list
from tests.llm.samples import documents, odd_documents, prose

PATTERNS = (
    ("assign", r"""(?a)(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def base_spans(text):
    spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(s[2] for s in sorted(spans))


def test_known_formats_match_python(spark):
    hexes = hashlib.sha256(b"made up").hexdigest()
    texts = [f"é\U0001F600 password = '{hexes}' and TOKEN:abc Api_Key=x.y-z1", "secret=token: abcdef passwd:short secret=abcdef",
             "AKIA" + "Q7" * 8 + " AKIAQ7 xAKIA" + "Z" * 40, f"ſecret=abcdefgh to\u212Aen=abcdefgh {hexes}{hexes}",
             " ".join(f"token={k:06d}" for k in range(700)), "token=\nabcdefgh token = \"abc_def\""]
    docs = odd_documents(spark).unionByName(documents(spark, texts))
    found = scan_secrets(docs, carry=["text"]).select("row.text", span_list(F.col("base")).alias("spans")).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.spans == base_spans(r.text)


def test_models_find_random_keys_but_no_names(spark):
    """All secrets that patterns know are hex here, so the models can't learn others from them."""
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(alphabet, k=size)) for size in (20, 32, 40) for _ in range(20)
            for alphabet in (letters, letters + "+/", letters[:26] + "234567", letters[26:], "0123456789ABCDEF")]
    words = [prose(k, 4).replace(".", "").split() for k in range(100)]
    common = "parse invoice shipping gateway monthly wrapper balance bridge window socket".split()
    words += [rng.choices(common, k=4) for _ in range(100)]
    names = [style(w) for w in words for style in (
        "_".join, "-".join, "/".join, lambda w: "".join(x.capitalize() for x in w), lambda w: f"{'_'.join(w).upper()}=2024")]
    known = [f"{prose(k, 8)} password={rng.randbytes(16).hex()}" for k in range(100)]
    docs = documents(spark, known + [f"{prose(k, 5)} {x} so." for k, x in enumerate(keys + names)])
    added = {r.row.doc_id: [s.value for s in r.added] for r in scan_secrets(docs).collect() if r.added}
    caught = [k for k, x in enumerate(keys) if added.get(100 + k) == [x]]
    assert len(caught) >= 0.9 * len(keys)  # though a fifth of the strings that count as ordinary are keys
    assert len(added) - len(caught) < 0.01 * len(names)


def test_no_documents(spark):
    assert scan_secrets(documents(spark, ["x"]).limit(0)).count() == 0
