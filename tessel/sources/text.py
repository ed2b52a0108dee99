"""Delimited text sources.

``read_lines`` turns text files into ``file_name, line_no, line`` rows with
1-based line numbers, computed without sending a file through one task: each
input split numbers its own lines, and a small per-split table of line
counts gives every split its starting offset within the file.

The ``parse_*`` functions take such a lines DataFrame (from files or from a
table with the same columns) and apply a fixed positional schema with no
header and no inference. Every line yields one row with an ``ok`` flag, so
invalid lines can be set aside with their file and line number instead of
failing the job or vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessel.functions.parse import (
    drop_one_cr, element, parse_decimal, parse_finite_decimal, parse_long, split_fields,
    split_fields_ws,
)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, line_no, line`` for every line of the given text files.

    Lines end at '\\n' only, so a carriage return before it stays in ``line``.
    """
    return number_lines(with_file_position(spark.read.option("lineSep", "\n").text(paths)))


def with_file_position(text: DataFrame) -> DataFrame:
    """``line, file_name, block`` of a text source (batch or stream)."""
    return text.select(F.col("value").alias("line"),
                       F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("block"))


def number_lines(positioned: DataFrame) -> DataFrame:
    """Number ``line, file_name, block`` rows of a batch scan by line in file.

    Must be applied directly on the scan, before any shuffle, so that row ids
    follow the order of lines inside each split.
    """
    raw = positioned.select("line", "file_name", "block",
                            F.monotonically_increasing_id().alias("rid"))
    # Ids are consecutive within a split, so (rid - first rid of the split)
    # is the line's index inside it.
    splits = raw.groupBy("file_name", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("rid").alias("first_rid"))
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block", "first_rid", "lines",
                            F.coalesce(F.sum("lines").over(w), F.lit(0)).alias("offset"))
    index = F.col("rid") - F.col("first_rid")
    # The text is scanned once to count and once to number. Should the second scan
    # be split in another way, the job fails rather than lose or misnumber lines.
    line_no = (F.when((index >= 0) & (index < F.col("lines")), F.col("offset") + index + 1)
               .otherwise(F.raise_error(F.lit("a text file was split differently when read again; run the job again"))))
    return (raw.join(offsets, ["file_name", "block"], "left")
            .select("file_name", line_no.alias("line_no"), "line"))


def parse_points(lines: DataFrame) -> DataFrame:
    """``x,y`` lines: ``file_name, line_no, x, y, ok``.

    Valid when the first two fields (after dropping one trailing CR and
    trimming spaces) are finite ASCII decimal numbers; extra fields are
    ignored.
    """
    f = split_fields(drop_one_cr(F.col("line")))
    x = parse_finite_decimal(element(f, 1))
    y = parse_finite_decimal(element(f, 2))
    ok = x.isNotNull() & y.isNotNull()
    return lines.select("file_name", "line_no",
                        F.when(ok, x).alias("x"), F.when(ok, y).alias("y"), ok.alias("ok"))


def parse_centroid_lines(lines: DataFrame) -> DataFrame:
    """Centroid files: ``file_name, line_no, pos, cx, cy, ok``.

    ``pos`` is the 0-based rank of the line in its file by ``line_no``,
    counting invalid lines too. Centroid files are small lists, so ranking
    within a file is cheap.
    """
    p = parse_points(lines)
    w = Window.partitionBy("file_name").orderBy("line_no")
    return p.select("file_name", "line_no", (F.row_number().over(w) - 1).cast("int").alias("pos"),
                    F.col("x").alias("cx"), F.col("y").alias("cy"), "ok")


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Ragged ``id,n1,n2,...`` lines: ``file_name, line_no, vertex_id,
    neighbors, ok``.

    One trailing CR is dropped, fields are trimmed, trailing empty fields
    are dropped, and the line is valid when at least one field remains and
    every field is an ASCII base-10 64-bit integer.
    """
    body = F.regexp_replace(drop_one_cr(F.col("line")), r"[ ,]+\z", "")
    f = split_fields(body)
    ids = F.transform(f, lambda s: parse_long(s))
    ok = (F.length(body) > 0) & F.forall(ids, lambda v: v.isNotNull())
    return lines.select(
        "file_name", "line_no",
        F.when(ok, F.element_at(ids, 1)).alias("vertex_id"),
        F.when(ok, F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))).alias("neighbors"),
        ok.alias("ok"))


def parse_matrix(lines: DataFrame, matrix: str | Column | None = None) -> DataFrame:
    """Permissive ``i,j,v`` lines: ``file_name, line_no, matrix, i, j, v``.

    Fields are trimmed of all white space; a missing or unparsable field is
    null; extra fields are ignored; no line is dropped. ``matrix`` labels the
    rows; by default it is taken from a ``M-`` or ``N-`` file name prefix.
    """
    f = split_fields_ws(F.col("line"))
    label = (F.lit(matrix) if matrix is not None
             else F.regexp_extract(F.col("file_name"), r"(?:^|/)([MN])-[^/]*$", 1))
    return lines.select(
        "file_name", "line_no", label.alias("matrix"),
        parse_long(element(f, 1)).alias("i"),
        parse_long(element(f, 2)).alias("j"),
        parse_decimal(element(f, 3)).alias("v"))


def centroid_file_problems(parsed: DataFrame) -> DataFrame:
    """Files of parsed centroid lines that hold an invalid line."""
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(~F.col("ok"), 1)).alias("invalid"))
            .where(F.col("invalid") > 0))
