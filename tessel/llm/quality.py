"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good, bad, or abstains.
No rule has to be right: expectation-maximisation estimates from all
documents how often each vote is cast on good and on bad texts, and a document
is judged by the posterior probability that it is good.

Only Spark's own functions run on the documents. The driver sees one count
per combination of votes, at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import BLANKS, bind, pack, stored, word_array
from tessel.sources.tables import load_table

#: Words in a window of the repetition count.
WINDOW = 8
#: Least probability of being good; only near-certain rejects go.
THRESHOLD = 0.1
#: Characters that mark menus, markup and noise.
SYMBOLS = r"[#*$%&|<>]+"


def _repeated_words(words: Column) -> Column:
    """Words that lie in a WINDOW-word window found twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(starts: Column) -> Column:
        # A window adds the words up to the next repeated window, WINDOW at most.
        steps = F.transform(starts, lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    def repeats(sorted_windows: Column) -> Column:
        same = F.filter(sorted_windows, lambda w, k: (
            F.coalesce(F.get(sorted_windows, k + 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(sorted_windows, F.greatest(k - 1, F.lit(0)))["h"] == w["h"], F.lit(False))
            & (k > 0)))
        return F.sort_array(F.transform(same, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(pairs, repeats), covered))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(bind(windows, count)).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_lines (lines with a word),
    n_repeat_words (see WINDOW), n_distinct (different words), n_doubled (words
    followed by themselves), n_letters, n_capitals and n_shouts (exclamation
    marks).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    without = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    by_word = bind(word_array(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i + 1))).cast("long").alias("n_doubled")))
    by_line = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        by_word.alias("word"), by_line.alias("line"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without(r"\p{L}+").cast("long").alias("n_letters"),
        without(r"\p{Lu}+").cast("long").alias("n_capitals"),
        without(r"!+").cast("long").alias("n_shouts"))


def rule_votes(s: Column) -> dict[str, Column]:
    """Each rule's vote on the statistics ``s``: 1 good, -1 bad, 0 abstains.

    Every common fault concerns at least two rules, because the model learns
    whom to trust from votes that agree.
    """
    words = F.greatest(s["word"]["n_words"], F.lit(1))
    chars = F.greatest(s["word"]["word_chars"], F.lit(1))

    def low_is_good(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)

    return {
        "length": F.when(s["word"]["n_words"] >= 50, 1).otherwise(0),
        "word_length": F.when((s["word"]["word_chars"] / words).between(3, 10), 1)
                        .when((s["word"]["word_chars"] / words).between(2, 14), 0).otherwise(-1),
        "symbols": low_is_good(s["n_symbols"] / words, 0.02, 0.1),
        "repetition": low_is_good(s["word"]["n_repeat_words"] / words, 0.05, 0.25),
        "same_lines": low_is_good(s["line"]["n_dup_lines"] / F.greatest(s["line"]["n_lines"], F.lit(1)), 0.1, 0.3),
        "other_signs": low_is_good(1 - s["n_letters"] / chars, 0.07, 0.1),
        "few_words": low_is_good(1 - s["word"]["n_distinct"] / words, 0.6, 0.8),
        "doubled_words": low_is_good(s["word"]["n_doubled"] / words, 0.05, 0.2),
        "capitals": low_is_good(s["n_capitals"] / chars, 0.15, 0.3),
        "shouting": low_is_good(s["n_shouts"] / words, 0.02, 0.1),
    }


@dataclass(frozen=True)
class VoteModel:
    """``prior``: log odds that a document is good. ``weight[j][v + 1]``: what
    vote ``v`` of rule ``j`` adds to them."""

    prior: float
    weight: tuple[tuple[float, float, float], ...]

    def p_good(self, votes: tuple[int, ...]) -> float:
        odds = self.prior + sum(w[v + 1] for v, w in zip(votes, self.weight))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def fit_votes(counts: dict[tuple[int, ...], int], n_rules: int, rounds: int = 200,
              guess: float = 0.85, trust: float = 0.25) -> VoteModel:
    """Expectation-maximisation over the counts of each combination of votes.

    The search starts from the guess that a text without a vote against it is
    good with probability ``guess``, and one with such a vote bad. The guess
    also counts as ``trust`` times the real documents throughout, so that good
    and bad can't change places, and rules that all vote alike, or no documents
    at all, still give a defined model.
    """
    first = {votes: 1 - guess if -1 in votes else guess for votes in counts}
    belief, model = first, None
    for _ in range(rounds):
        cast = {y: [[1e-3] * 3 for _ in range(n_rules)] for y in (0, 1)}
        total = [3e-3, 3e-3]
        for votes, n in counts.items():
            p = (belief[votes] + trust * first[votes]) / (1 + trust)
            for y, share in ((1, p), (0, 1 - p)):
                total[y] += n * share
                for j, v in enumerate(votes):
                    cast[y][j][v + 1] += n * share
        model = VoteModel(math.log(total[1] / total[0]), tuple(
            tuple(math.log(cast[1][j][v] / total[1]) - math.log(cast[0][j][v] / total[0]) for v in range(3))
            for j in range(n_rules)))
        new = {votes: model.p_good(votes) for votes in counts}
        change = max((abs(new[v] - belief[v]) for v in counts), default=0.0)
        belief = new
        if change < 1e-9:
            break
    return model


def _scored(docs: DataFrame, text: str, carry: list[str] | None) -> DataFrame:
    scored = pack(docs, text, carry).select("row", text_statistics(F.col("text")).alias("stats"))
    return scored.select("row", "stats", F.array(*rule_votes(F.col("stats")).values()).alias("votes"))


def _fit(scored: DataFrame) -> VoteModel:
    counts = {tuple(r["votes"]): r["count"] for r in scored.groupBy("votes").count().collect()}
    return fit_votes(counts, len(rule_votes(F.col("stats"))))


def _judged(scored: DataFrame, model: VoteModel, threshold: float) -> DataFrame:
    odds = F.lit(model.prior)
    for j, weight in enumerate(model.weight):
        vote = F.get("votes", F.lit(j))
        odds = odds + F.when(vote < 0, weight[0]).when(vote == 0, weight[1]).otherwise(weight[2])
    w = F.col("stats.word")
    return (scored
            .withColumn("base_failed", (w["n_words"] < 20) | (100 * w["n_repeat_words"] > 30 * w["n_words"]))
            .withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)))


def judge_quality(docs: DataFrame, carry: list[str], text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``row`` (the columns ``carry``), ``stats``, ``votes``, ``base_failed``,
    ``p_good`` and ``kept`` for every row of ``docs``.

    A text of under 20 words, or with over 30% of its words in repeated
    windows, fails outright; the others are kept when the posterior
    probability of being good reaches ``threshold``. Null and empty texts
    count as texts of no words. Repeated rows are judged alike, each on its
    own row. The statistics are written once to the shared folder, because the
    model needs all votes before it can judge any.
    """
    scored = stored(_scored(docs, text, carry), "quality")
    return _judged(scored, _fit(scored), threshold)


def keep_good_documents(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` would keep, columns unchanged.

    The texts are read twice, for the votes and for the verdicts, so that no
    copy of the corpus has to be written in between.
    """
    scored = _scored(docs, text, None)
    return _judged(scored, _fit(scored), threshold).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, rule verdict and posterior for every document."""
    docs = load_table(spark, tables_dir, "documents")
    judged = judge_quality(docs, carry=["doc_id"])
    return judged.select(
        F.col("row.doc_id").alias("doc_id"), F.col("stats.word.n_words").alias("n_words"),
        F.col("stats.word.word_chars").alias("word_chars"), F.col("stats.n_symbols").alias("n_symbols"),
        F.col("stats.line.n_dup_lines").alias("n_dup_lines"),
        F.col("stats.word.n_repeat_words").alias("n_repeat_words"), "base_failed", "kept", "p_good")
