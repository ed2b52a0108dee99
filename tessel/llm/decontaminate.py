"""Benchmark decontamination by question templates.

Numbers, names and units are replaced with typed placeholders, so a question
and its copy with other values have the same template. Windows of a few
template words are hash-joined between documents and benchmark items. An item
counts as leaked into a document when most of its windows are there. A value
that the item repeats should be replaced by one and the same value throughout a
copy; windows with a slot where it isn't count only if they are word for word
the item's.

Only Spark's own functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import bind, column, stored
from tessel.sources.tables import load_table

#: Template words in a window.
WINDOW = 5
#: Most benchmark windows that are broadcast, about 40 bytes each.
BROADCAST_WINDOWS = 1 << 21
#: Words that name a unit of measure or money.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce "
         "ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute "
         "minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros "
         "percent mph kmh").split()

_NAME, _NUMBER, _UNIT = "\x01", "\x02", "\x03"


def _words(text: Column) -> Column:
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\x01.,]+|[.,]+(?!\p{N})|(?<!\p{N})[.,]+", " ")
    return F.filter(F.split(text, " +"), lambda w: w != "")


def template_words(text: Column) -> Column:
    """An array of (``t``, ``v``): the hash of each word's template form, and for a
    number, name or unit the hash of the value that stood there (else null).

    Words are runs of letters and digits in lower case; a name is a
    capitalised word that follows another word or a comma; a number may hold
    ``.`` and ``,``.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},] )", _NAME)

    def form(w: Column) -> Column:
        kind = (F.when(F.startswith(w, F.lit(_NAME)), F.lit(_NAME))
                .when((w >= "0") & (w < ":"), F.lit(_NUMBER))
                .when(w.isin(UNITS), F.lit(_UNIT)))
        return bind(kind, lambda k: F.struct(
            F.xxhash64(F.coalesce(k, w)).alias("t"), F.when(k.isNotNull(), F.xxhash64(w)).alias("v")))

    return F.transform(_words(text), form)


def template_windows(text: Column) -> Column:
    """An array of (``at``, ``h``, ``v``): start, hash and slot values (null for
    other words) of every window of WINDOW template words."""
    def windows(w: Column) -> Column:
        return F.transform(_starts(w, WINDOW), lambda x, i: bind(F.slice(w, i + 1, WINDOW), lambda s: F.struct(
            i.alias("at"), F.xxhash64(s["t"]).alias("h"), s["v"].alias("v"))))

    return bind(template_words(text), windows)


def plain_windows(text: Column, length: int) -> Column:
    """The same for windows of ``length`` words as they are, without slots."""
    none = F.array().cast("array<bigint>")
    return bind(_words(F.coalesce(text, F.lit(""))), lambda w: F.transform(_starts(w, length), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(F.lit(length), F.slice(w, i + 1, length)).alias("h"), none.alias("v"))))


def _starts(words: Column, length: int) -> Column:
    """As many elements as there are windows of ``length`` words."""
    return F.slice(words, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))


def item_windows(items: DataFrame) -> DataFrame:
    """``asked``, ``asked_at``, ``h``, ``asked_v`` and ``words`` (their length) of
    all windows of the items; an item of under WINDOW words is one window."""
    sized = stored(items.select("asked", "text", F.least(F.size(template_words(F.col("text"))), F.lit(WINDOW)).alias("words"))
                   .where("words > 0"), "items")
    found = [sized.where(F.col("words") == n).select("asked", "words", F.inline(
        plain_windows(F.col("text"), n) if n < WINDOW else template_windows(F.col("text")))) for n in range(1, WINDOW + 1)]
    return reduce(DataFrame.unionByName, found).select(
        "asked", F.col("at").alias("asked_at"), "h", F.col("v").alias("asked_v"), "words")


def _consistent(hits: Column) -> Column:
    """The hashes ``h`` of those windows of one alignment that count: all whose
    values ``v`` are the item's own, ``asked_v``, and others unless they hold a
    value of the item that was replaced by different ones."""
    slots = F.array_sort(F.filter(F.flatten(F.transform(hits, lambda x: F.arrays_zip(
        x["asked_v"].alias("asked"), x["v"].alias("said")))), lambda s: s["asked"].isNotNull()))

    def clashing(s: Column) -> Column:
        def differs(x: Column, i: Column) -> Column:
            before = F.get(s, i - 1)
            return (before["asked"] == x["asked"]) & (before["said"] != x["said"])
        return F.array_distinct(F.transform(F.filter(s, differs), lambda x: x["asked"]))

    return bind(bind(slots, clashing), lambda c: F.transform(F.filter(hits, lambda x: (x["v"] == x["asked_v"]) | ~F.coalesce(
        F.arrays_overlap(x["asked_v"], c), F.lit(False))), lambda x: x["h"]))


def _identity(text: Column) -> list[Column]:
    """128 bits that stand for a text."""
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", coverage: float = 0.8) -> DataFrame:
    """``h1`` and ``h2`` (hashes that stand for a document's text), ``item``
    and ``coverage`` for every text that an item has leaked into.

    At least ``coverage`` of the item's distinct windows must be in the text.
    Windows count if their slots are filled consistently or as in the item. An
    item of under WINDOW words must be there word for word; items and texts
    without a word, null ones included, never match.
    Documents with the same text give one row; items with the same text are
    all reported, without an id too.
    """
    named = items.select(column(item).alias("item"), F.xxhash64(column(item_text)).alias("asked"),
                         column(item_text).alias("text"))
    windows = stored(item_windows(named.dropDuplicates(["asked"])), "benchmark")
    short = [r["words"] for r in windows.select("words").distinct().where(F.col("words") < WINDOW).collect()]
    made = [template_windows(column(text)), *[plain_windows(column(text), n) for n in sorted(short)]]
    said = docs.select(*_identity(column(text)), F.inline(F.concat(*made) if short else made[0]))
    # A benchmark of bounded size goes to every task; a larger one meets the texts' windows in a shuffle.
    asked = windows.drop("words")
    hits = said.join(F.broadcast(asked) if windows.count() <= BROADCAST_WINDOWS else asked, "h")
    pair = ["h1", "h2", "asked"]
    found = (hits.groupBy(*pair, (F.col("at") - F.col("asked_at")).alias("shift"))
             .agg(F.collect_set(F.struct("h", "v", "asked_v")).alias("hits"))
             .groupBy(*pair).agg(F.size(F.array_distinct(F.flatten(F.collect_set(_consistent(F.col("hits")))))).alias("found")))
    sizes = windows.groupBy("asked").agg(F.countDistinct("h").alias("windows"))
    return (found.join(sizes, "asked").where(F.col("found") >= coverage * F.col("windows"))
            .join(named.select("asked", "item"), "asked")
            .select("h1", "h2", "item", (F.col("found") / F.col("windows")).alias("coverage")))


def drop_leaking_documents(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, columns
    unchanged. Null texts stay."""
    leaks = stored(find_leaks(docs, items, text).select("h1", "h2").distinct(), "leaks")
    own = docs.select("*", *[h.alias(f"_text_{k}") for k, h in enumerate(_identity(column(text)))])
    return own.join(leaks, (own[own.columns[-2]] == leaks["h1"]) & (own[own.columns[-1]] == leaks["h2"]),
                    "left_anti").select(*[column(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``item_id`` and window coverage of every benchmark item
    found in a document."""
    docs = load_table(spark, tables_dir, "documents")
    leaks = stored(find_leaks(docs, load_table(spark, tables_dir, "benchmark")), "leaks")
    return (docs.select("doc_id", *_identity(F.col("text"))).join(leaks, ["h1", "h2"])
            .select("doc_id", F.col("item").alias("item_id"), "coverage"))
