"""Reference SQL for the line parsers (DuckDB over the ``raw_lines`` view).

The number patterns are the same ASCII-only forms the Spark parsers use.
"""

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT = r"[+-]?[0-9]+"

_POINT_FIELDS = f"""
f AS (
  SELECT file_name, line_no,
         list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda s: trim(s)) AS fs
  FROM raw_lines WHERE {{where}}
),
v AS (
  SELECT file_name, line_no,
         CASE WHEN len(fs) >= 1 AND regexp_full_match(fs[1], '{_DEC}') THEN TRY_CAST(fs[1] AS DOUBLE) END AS a,
         CASE WHEN len(fs) >= 2 AND regexp_full_match(fs[2], '{_DEC}') THEN TRY_CAST(fs[2] AS DOUBLE) END AS b
  FROM f
),
p AS (
  SELECT file_name, line_no, a, b, coalesce(isfinite(a) AND isfinite(b), false) AS ok FROM v
)
"""

POINT_LINES_SQL = "WITH " + _POINT_FIELDS.replace("{where}", "starts_with(file_name, 'points/')") + """
SELECT file_name, line_no, CASE WHEN ok THEN a END AS x, CASE WHEN ok THEN b END AS y, ok FROM p
"""

CENTROID_LINES_SQL = "WITH " + _POINT_FIELDS.replace("{where}", "starts_with(file_name, 'centroids/')") + """
SELECT file_name, line_no,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS INTEGER) AS pos,
       CASE WHEN ok THEN a END AS cx, CASE WHEN ok THEN b END AS cy, ok
FROM p
"""

ADJACENCY_LINES_SQL = f"""
WITH body AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '\\r$', ''), '[ ,]+$', '') AS b
  FROM raw_lines WHERE starts_with(file_name, 'graph/')
),
f AS (
  SELECT file_name, line_no, b,
         list_transform(string_split(b, ','), lambda s: trim(s)) AS fs
  FROM body
),
ids AS (
  SELECT file_name, line_no, b,
         list_transform(fs, lambda s: CASE WHEN regexp_full_match(s, '{_INT}') THEN TRY_CAST(s AS BIGINT) END) AS xs
  FROM f
),
chk AS (
  SELECT file_name, line_no, xs,
         length(b) > 0 AND len(list_filter(xs, lambda v: v IS NULL)) = 0 AS ok
  FROM ids
)
SELECT file_name, line_no,
       CASE WHEN ok THEN xs[1] END AS vertex_id,
       CASE WHEN ok THEN xs[2:] END AS neighbors,
       ok
FROM chk
"""

MATRIX_LINES_SQL = f"""
WITH f AS (
  SELECT file_name, line_no,
         list_transform(string_split(line, ','), lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS fs
  FROM raw_lines
  WHERE starts_with(file_name, 'matrix/M-') OR starts_with(file_name, 'matrix/N-')
)
SELECT file_name, line_no,
       CASE WHEN starts_with(file_name, 'matrix/M-') THEN 'M' ELSE 'N' END AS matrix,
       CASE WHEN len(fs) >= 1 AND regexp_full_match(fs[1], '{_INT}') THEN TRY_CAST(fs[1] AS BIGINT) END AS i,
       CASE WHEN len(fs) >= 2 AND regexp_full_match(fs[2], '{_INT}') THEN TRY_CAST(fs[2] AS BIGINT) END AS j,
       CASE WHEN len(fs) >= 3 AND regexp_full_match(fs[3], '{_DEC}') THEN TRY_CAST(fs[3] AS DOUBLE) END AS v
FROM f
"""

UNUSABLE_CENTROID_FILES_SQL = f"""
WITH c AS ({CENTROID_LINES_SQL})
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS invalid
FROM c GROUP BY file_name HAVING count(*) FILTER (WHERE NOT ok) > 0
"""
