"""Property tests: the Spark line parsers agree with a plain Python reading
of the same rules on randomly generated, mostly malformed lines."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tessel.sources.text import parse_adjacency, parse_matrix, parse_points

DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")

# Made-up line fragments, chosen to hit the edge cases of the formats.
ALPHABET = st.sampled_from(["0", "1", "7", "9", "12", "-", "+", ".", "e", "E", ",", ",", " ",
                            "\r", ";", "x", "１", "NaN", "1e999", "99999999999999999999"])
LINES = st.lists(st.lists(ALPHABET, max_size=8).map("".join), min_size=1, max_size=60)


def frame(spark, lines):
    return spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def py_decimal(s):
    if DEC.fullmatch(s) is None:
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def py_point(line):
    if line.endswith("\r"):
        line = line[:-1]
    f = [x.strip(" ") for x in line.split(",")]
    if len(f) < 2:
        return (None, None, False)
    x, y = py_decimal(f[0]), py_decimal(f[1])
    ok = x is not None and y is not None
    return (x if ok else None, y if ok else None, ok)


def py_adjacency(line):
    if line.endswith("\r"):
        line = line[:-1]
    body = line.rstrip(" ,")
    if not body:
        return (None, None, False)
    ids = []
    for f in (x.strip(" ") for x in body.split(",")):
        if INT.fullmatch(f) is None or not -(1 << 63) <= int(f) < (1 << 63):
            return (None, None, False)
        ids.append(int(f))
    return (ids[0], ids[1:], True)


@settings(max_examples=25, deadline=None)
@given(LINES)
def test_point_parser_matches_python(spark, lines):
    got = [(r.x, r.y, r.ok) for r in parse_points(frame(spark, lines)).orderBy("line_no").collect()]
    assert got == [py_point(s) for s in lines]


@settings(max_examples=25, deadline=None)
@given(LINES)
def test_adjacency_parser_matches_python(spark, lines):
    got = [(r.vertex_id, r.neighbors, r.ok) for r in
           parse_adjacency(frame(spark, lines)).orderBy("line_no").collect()]
    assert got == [py_adjacency(s) for s in lines]


def py_matrix(line):
    f = [re.sub(r"^\s+|\s+$", "", x) for x in line.split(",")]

    def whole(i):
        if len(f) <= i or INT.fullmatch(f[i]) is None or not -(1 << 63) <= int(f[i]) < (1 << 63):
            return None
        return int(f[i])

    v = float(f[2]) if len(f) > 2 and DEC.fullmatch(f[2]) else None
    return (whole(0), whole(1), v)


MATRIX_LINES = st.lists(st.lists(st.sampled_from(["0", "3", "12", "-", ".", "e", "5", ",", ",", " ", "\t",
                                                  "\r", "x", "NaN", "２"]), max_size=8).map("".join),
                        min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(MATRIX_LINES)
def test_matrix_parser_matches_python(spark, lines):
    got = [(r.i, r.j, r.v) for r in parse_matrix(frame(spark, lines), "M").orderBy("line_no").collect()]
    want = [py_matrix(s) for s in lines]
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert (g[2] is None and w[2] is None) or g[2] == w[2] or (math.isinf(g[2]) and math.isinf(w[2]))
    assert len(got) == len(want)
