"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.session import scratch_path

#: Blanks that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside the lambda of a higher-order function, Spark evaluates an outer
    expression again for every element; a bound value is only looked up.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    """The words of a text: runs of characters other than BLANKS; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \t-\r]+"))


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack(docs: DataFrame, text: str, carry: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, all by default) and ``text``, so that no
    name an operator adds can clash with a column of its input."""
    return docs.select(F.struct(*[column(c) for c in carry or docs.columns]).alias("row"),
                       column(text).alias("text"))


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared folder and read back; ``options`` are
    the writer's."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def file_order(df: DataFrame) -> list[Column]:
    """Columns that sort ``df``, read from files, as its files hold the rows."""
    place = df.metadataColumn("_metadata")
    return [place["file_path"], place["row_index"]]
