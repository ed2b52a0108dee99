"""Secret scans: known formats, and random strings by character Markov models.

Keys and passwords in known formats are found by pattern. For all others, one
Markov model for each alphabet that keys are written in learns from random
strings, and two models of ordinary strings learn from generated identifiers
and from the corpus's own strings that no pattern matched. A string is reported
when the best random model makes it far likelier than the best ordinary one.

Only Spark's own functions run on the texts. The driver sees the counts of
character pairs, at most 68 squared for each model.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import bind, column, stored
from tessel.sources.tables import load_table

#: Kind, pattern, the group whose length counts, and its least length.
FORMATS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hex digits is matched whole, so shorter runs can be skipped at once.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: Alphabets of random keys, one model each.
RANDOM = {"hex": "0123456789abcdef", "upper hex": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
          "lower": "abcdefghijklmnopqrstuvwxyz0123456789", "base62": ALPHABET[:62], "base64": ALPHABET[:64]}
#: Words of generated identifiers.
NAMES = """access account action add address admin api app array async auth base batch block body buffer build button by
    cache call card cell change char check child class clear client clock close code column command common config connect
    content context control copy core count create current data date debug default delete device dialog disk display doc
    domain down draft edit element email empty end entry error event example export factory feature field file filter find
    first flag folder font for form format frame from function get global graph group handler has hash header height help
    history home host icon id image import index info init input insert instance int is item java job json key label last
    layout length level lib line link list load local lock log login main manager map margin master max memory menu message
    meta method min mode model module mouse name network new next node not null number object of off old on open option
    order output owner page panel parent parse path player plugin point policy pool port position post prefix process
    product profile project property provider proxy public query queue random range read record region register remote
    remove render report request reset resource response result return role root route row rule run sample save scale
    schedule schema screen script search select send server service session set setting share show size sort source
    space start state static status step stop storage store stream string style submit sync system tab table tag target
    task template temp test text thread time title to token tool top total track tree type unit up update upload url
    user util valid value vector version view web width window with word work write www xml year zone""".split()
#: Strings and characters of each generated sample.
SAMPLES, SAMPLE_CHARS = 5_000, 40
#: Share of each model's probability that doesn't depend on the character before.
UNSEEN = 0.2
#: Least log-likelihood ratio of a secret, in nats: at the start, and for each character.
MIN_RATIO, CHAR_RATIO = 4.0, 0.25

_NONE = "array<struct<kind: string, start: int, end: int, value: string>>"


def _running_sum(values: Column) -> Column:
    """Sums up to each element, by doubling: a step for each power of two below
    the number of elements."""
    def add(step: int, values: Column) -> Column:
        return bind(values, lambda v: F.when(F.size(v) <= step, v).otherwise(F.transform(
            v, lambda x, i: x + F.when(i >= step, F.get(v, F.greatest(i - step, F.lit(0)))).otherwise(0))))

    return reduce(lambda sums, k: add(1 << k, sums), range(24), values)


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` whose ``group`` has
    ``least`` characters or more, as (kind, start, end, value) in code points."""
    def place(hits: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        ends = _running_sum(bind(gaps, lambda g: F.transform(hits, lambda h, i: F.char_length(h) + F.char_length(F.get(g, i)))))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        spans = bind(ends, lambda e: bind(values, lambda v: F.transform(hits, lambda h, i: F.struct(
            F.lit(kind).alias("kind"), (F.get(e, i) - F.char_length(h)).alias("start"), F.get(e, i).alias("end"),
            F.get(v, i).alias("value")))))
        return F.filter(spans, lambda s: F.char_length(s["value"]) >= least)

    return F.when(F.rlike(text, F.lit(pattern)), bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(
        F.array().cast(_NONE))


def _pairs(value: Column) -> Column:
    return bind(F.split(value, ""), lambda chars: F.transform(
        F.sequence(F.lit(0), F.char_length(value) - 2), lambda i: F.concat(F.get(chars, i), F.get(chars, i + 1))))


def random_strings(spark: SparkSession) -> DataFrame:
    """``kind`` and ``value`` of labelled samples: random strings over each of
    the alphabets, and identifiers joined from NAMES in five styles."""
    def pick(choices: Column, n: int, k: Column) -> Column:
        return F.get(choices, F.pmod(F.xxhash64("id", k), F.lit(n)).cast("int"))

    rows, places = spark.range(SAMPLES), F.sequence(F.lit(1), F.lit(SAMPLE_CHARS))
    chars = [rows.select(F.lit(kind).alias("kind"), F.array_join(F.transform(places, lambda k: pick(
        F.split(F.lit(letters), ""), len(letters), k)), "").alias("value")) for kind, letters in RANDOM.items()]
    words = F.transform(F.sequence(F.lit(1), F.lit(6)), lambda k: pick(F.split(F.lit(" ".join(NAMES)), " "), len(NAMES), k))
    capitals = F.transform(words, lambda w: F.initcap(w))
    number = F.pmod(F.xxhash64("id"), F.lit(3000)).cast("string")
    styles = F.array(F.array_join(words, "_"), F.array_join(words, "-"), F.concat(F.lit("/"), F.array_join(words, "/")),
                     F.concat(F.array_join(capitals, ""), number), F.concat(F.upper(F.array_join(words, "_")), F.lit("="), number))
    names = rows.select(F.lit("identifier").alias("kind"), F.explode(styles).alias("value"))
    return reduce(DataFrame.unionByName, chars, names)


def train_models(strings: DataFrame) -> dict[str, dict[str, float]]:
    """By kind of string, the log-probability of each character after another.

    ``strings`` has labelled samples: ``kind`` and ``value``. One sighting of
    each pair is taken off, so a lone secret among ordinary strings teaches
    nothing. A share of UNSEEN is left to characters by themselves, so that words
    no sample has are not taken for random ones.
    """
    counts = strings.where(F.char_length("value") > 1).select("kind", F.explode(_pairs(F.col("value"))).alias("pair")) \
        .groupBy("kind", "pair").count().collect()
    models = {}
    for kind in {r["kind"] for r in counts}:
        pair = {r["pair"]: r["count"] - 1 for r in counts if r["kind"] == kind}
        after, single = Counter(), Counter()
        for (a, b), n in pair.items():
            after[a] += n
            single[b] += n
        total = sum(single.values())
        alone = {b: (single[b] / max(total, 1) + 1 / len(ALPHABET)) / 2 for b in ALPHABET}
        models[kind] = {a + b: math.log((1 - UNSEEN) * pair.get(a + b, 0) / max(after[a], 1) + UNSEEN * alone[b])
                        for a in ALPHABET for b in ALPHABET}
    return models


def likelihood(value: Column, model: dict[str, float]) -> Column:
    """The log-likelihood of a string over ALPHABET."""
    table = [0.0] * (128 * 128)
    for pair, x in model.items():
        table[ord(pair[0]) * 128 + ord(pair[1])] = round(x, 4)
    lookup = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, p: total + F.get(
        lookup, F.ascii(p) * 128 + F.ascii(F.substring(p, 2, 1))))


def ratio(value: Column, models: dict[str, dict[str, float]]) -> Column:
    """The log-likelihood ratio of a string: best random model to best other."""
    sides = [[likelihood(value, m) for kind, m in sorted(models.items()) if (kind in RANDOM) == wanted] for wanted in (True, False)]
    best = [F.array_max(F.array(*side)) for side in sides]
    return best[0] - best[1]


def scan_secrets(docs: DataFrame, text: str = "text", carry: list[str] | None = None,
                 min_ratio: float = MIN_RATIO, char_ratio: float = CHAR_RATIO) -> DataFrame:
    """``row`` (the columns ``carry``, all by default), ``base`` and ``added``.

    ``base`` holds the spans in known formats, ``added`` those that only the
    models find, kind ``random``; a string that overlaps a base span is not
    added. Null and empty texts have no spans; repeated rows are scanned alike.
    """
    body = F.coalesce(column(text), F.lit(""))
    found = stored(docs.select(
        F.struct(*[column(c) for c in carry or docs.columns]).alias("row"),
        F.concat(*[find_spans(body, *f) for f in FORMATS]).alias("base"),
        find_spans(body, "random", CANDIDATE).alias("strings"))
        .withColumn("strings", F.filter("strings", lambda s: ~F.exists(
            "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))), "spans")
    ordinary = found.select(F.lit("corpus").alias("kind"), F.explode("strings.value").alias("value"))
    models = train_models(random_strings(docs.sparkSession).unionByName(ordinary))
    return found.select("row", "base", F.filter("strings", lambda s: ratio(s["value"], models)
                                                >= min_ratio + char_ratio * F.char_length(s["value"])).alias("added"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then kind in the order of
    FORMATS, joined by commas."""
    kinds = F.array(*[F.lit(f[0]) for f in FORMATS], F.lit("random"))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by format, a digest of the known formats' spans, and all spans of
    every document."""
    found = scan_secrets(load_table(spark, tables_dir, "documents"), carry=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("row.doc_id").alias("doc_id"), *[count(f[0]) for f in FORMATS],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.concat("base", "added")).alias("spans"))
