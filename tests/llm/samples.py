"""Rows made up for the tests: invented words, odd texts and clashing columns."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tas ver dol qui sen par ta ru ne fi go ban".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences, the same for the same seed."""
    rng = random.Random(seed)
    out, left = [], 0
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        out.append(word if left else word.capitalize())
        left = left - 1 if left else rng.randint(4, 14)
        if not left:
            out[-1] += "."
    return " ".join(out)


ODD_TEXTS = [None, "", " \t\n", "One", "a b", "\x00\x01 \\ ### </turn>", "É é \U0001F600 ſ K", "x" * 300_000,
             "go " * 30_000, prose(1, 20_000)]

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, `row` string, kept boolean, "
          "h1 string, fingerprint int, size string, `a.b` int, number int")


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents with the columns of the operators' own names beside their own."""
    rows = [(k, t, None, sources[k] if sources else f"s{k % 3}", len(t or ""), "r", None, "h", k, None, 1, 5)
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, some without an id or source, with two rows given twice."""
    docs = documents(spark, ODD_TEXTS, [None, "", "b", "b", "a", "a", None, "c", "c", "b"])
    nulls = spark.createDataFrame([(None,) * 12, (None, prose(2, 60), *(None,) * 10)], SCHEMA)
    return docs.unionByName(nulls).unionByName(nulls).unionByName(docs.where("doc_id in (3, 9)"))
