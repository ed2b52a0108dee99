"""Reference SQL for the matrix queries, written for DuckDB over the tables
registered as views under their own names. Tests run these beside the
Spark plans and compare the results."""

_FACTORS = """
m AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'M'),
n AS (SELECT i, j, v FROM matrix_entries WHERE matrix = 'N')
"""

PRODUCT_SQL = f"""
WITH {_FACTORS}
SELECT m.i AS i, n.j AS j, sum(m.v * n.v) AS v
FROM m JOIN n ON m.j = n.i
GROUP BY m.i, n.j
"""

BLOCK_PRODUCT_SQL = f"""
WITH {_FACTORS}
SELECT CAST(floor(m.i / 1000) AS BIGINT) AS block, m.i AS i, n.j AS j, sum(m.v * n.v) AS v
FROM m JOIN n ON m.j = n.i
GROUP BY m.i, n.j
"""

INNER_PAIRS_SQL = f"""
WITH {_FACTORS}
SELECT m.i AS i, m.j AS k, n.j AS j, m.v AS mv, n.v AS nv
FROM m JOIN n ON m.j = n.i
"""

PAIR_PRODUCTS_SQL = f"""
WITH {_FACTORS}
SELECT m.i AS i, n.j AS j, m.v * n.v AS p
FROM m JOIN n ON m.j = n.i
"""

PRODUCT_LINES_SQL = f"""
WITH {_FACTORS},
cells AS (SELECT m.i AS i, n.j AS j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
SELECT coalesce(CAST(i AS VARCHAR), '') || ',' || coalesce(CAST(j AS VARCHAR), '') || ','
       || coalesce(CAST(v AS VARCHAR), '') AS line
FROM cells
"""

CANONICAL_ENTRIES_SQL = """
SELECT matrix, i, j, sum(v) AS v, count(*) AS entries
FROM matrix_entries
WHERE i IS NOT NULL AND j IS NOT NULL
GROUP BY matrix, i, j
"""

MATRIX_STATS_SQL = """
WITH coords AS (
  SELECT matrix, count(*) AS coords
  FROM (SELECT DISTINCT matrix, i, j FROM matrix_entries WHERE i IS NOT NULL AND j IS NOT NULL)
  GROUP BY matrix
),
base AS (
  SELECT matrix,
         count(*) AS entries,
         count(*) FILTER (WHERE i IS NULL) AS null_i,
         count(*) FILTER (WHERE j IS NULL) AS null_j,
         count(*) FILTER (WHERE v IS NULL) AS null_v,
         count(*) FILTER (WHERE v = 0) AS zeros,
         count(*) FILTER (WHERE i IS NOT NULL AND j IS NOT NULL) AS with_ij,
         min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
  FROM matrix_entries GROUP BY matrix
)
SELECT b.matrix, b.entries, b.null_i, b.null_j, b.null_v, b.zeros,
       coalesce(c.coords, 0) AS coords, b.with_ij - coalesce(c.coords, 0) AS repeated,
       b.min_i, b.max_i, b.min_j, b.max_j
FROM base b LEFT JOIN coords c ON b.matrix = c.matrix
"""

INNER_INDEX_LOAD_SQL = f"""
WITH {_FACTORS},
a AS (SELECT j AS k, count(*) AS m_entries FROM m WHERE j IS NOT NULL GROUP BY j),
b AS (SELECT i AS k, count(*) AS n_entries FROM n WHERE i IS NOT NULL GROUP BY i)
SELECT coalesce(a.k, b.k) AS k,
       CAST(coalesce(a.m_entries, 0) AS BIGINT) AS m_entries,
       CAST(coalesce(b.n_entries, 0) AS BIGINT) AS n_entries,
       CAST(coalesce(a.m_entries, 0) * coalesce(b.n_entries, 0) AS BIGINT) AS pairs
FROM a FULL OUTER JOIN b ON a.k = b.k
"""

PRODUCT_SIZE_SQL = f"""
WITH {_FACTORS},
pairs AS (SELECT m.i AS i, n.j AS j FROM m JOIN n ON m.j = n.i)
SELECT (SELECT count(*) FROM pairs) AS pairs,
       (SELECT count(*) FROM (SELECT DISTINCT i, j FROM pairs)) AS cells
"""

COLUMN_SIMILARITIES_SQL = """
WITH cells AS (
  SELECT matrix, i, j, sum(v) AS v FROM matrix_entries
  WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
  GROUP BY matrix, i, j HAVING sum(v) <> 0
),
lengths AS (SELECT matrix, j, sqrt(sum(v * v)) AS length FROM cells GROUP BY matrix, j)
SELECT a.matrix, a.j AS j1, b.j AS j2, count(*) AS shared,
       sum(a.v * b.v) / (any_value(p.length) * any_value(q.length)) AS similarity
FROM cells a JOIN cells b ON a.matrix = b.matrix AND a.i = b.i AND a.j < b.j
JOIN lengths p ON p.matrix = a.matrix AND p.j = a.j
JOIN lengths q ON q.matrix = b.matrix AND q.j = b.j
GROUP BY a.matrix, a.j, b.j
"""
