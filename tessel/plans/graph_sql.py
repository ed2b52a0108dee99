"""Reference SQL for the graph queries (DuckDB over table views).

Breadth-first search is a recursive CTE over ``(id, seed, depth)`` rows
bounded by the round count; each vertex then keeps its smallest depth and
the lowest seed at that depth.
"""

_GRAPH = """
seeds AS (
  SELECT vertex_id FROM adjacency GROUP BY vertex_id ORDER BY min(line_no) LIMIT 10
),
declared AS (SELECT DISTINCT vertex_id AS id FROM adjacency),
edges AS (
  SELECT DISTINCT src, dst
  FROM (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency)
  WHERE dst IS NOT NULL
)
"""


def _bfs(rounds: int) -> str:
    return f"""WITH RECURSIVE {_GRAPH},
bfs(id, seed, depth) AS (
  SELECT vertex_id, vertex_id, 0 FROM seeds
  UNION
  SELECT e.dst, b.seed, b.depth + 1 FROM bfs b JOIN edges e ON e.src = b.id WHERE b.depth < {rounds}
),
best AS (SELECT id, min(depth) AS depth FROM bfs GROUP BY id),
lab AS (
  SELECT b.id, min(b.seed) AS seed, b.depth
  FROM bfs b JOIN best USING (id, depth) GROUP BY b.id, b.depth
),
verts AS (SELECT id FROM declared UNION SELECT id FROM lab),
state AS (
  SELECT v.id AS vertex_id, lab.seed AS seed, CAST(lab.depth AS INTEGER) AS depth
  FROM verts v LEFT JOIN lab ON v.id = lab.id
)
"""


SEEDED_STATE_SQL = f"""WITH {_GRAPH}
SELECT d.id AS vertex_id,
       CASE WHEN s.vertex_id IS NOT NULL THEN d.id END AS seed,
       CASE WHEN s.vertex_id IS NOT NULL THEN 0 END AS depth
FROM declared d LEFT JOIN seeds s ON d.id = s.vertex_id
"""

SEED_OFFERS_SQL = f"""WITH {_GRAPH}
SELECT e.dst AS vertex_id, e.src AS sender_id, e.src AS seed, 1 AS depth
FROM edges e JOIN seeds s ON e.src = s.vertex_id
"""

ONE_ROUND_STATE_SQL = _bfs(1) + "SELECT vertex_id, seed, depth FROM state\n"

ONE_ROUND_LABELS_SQL = _bfs(1) + "SELECT vertex_id, seed FROM state\n"

BFS_STATE_SQL = _bfs(8) + "SELECT vertex_id, seed, depth FROM state\n"

SIX_ROUND_LABELS_SQL = _bfs(6) + "SELECT vertex_id, seed FROM state\n"

PARTITION_SIZES_SQL = _bfs(8) + """
SELECT coalesce(seed, -1) AS seed, count(*) AS n FROM state GROUP BY coalesce(seed, -1)
"""

PARTITION_SIZE_LINES_SQL = _bfs(8) + """,
sizes AS (SELECT coalesce(seed, -1) AS seed, count(*) AS n FROM state GROUP BY coalesce(seed, -1))
SELECT 'tab' AS style, seed, CAST(seed AS VARCHAR) || chr(9) || CAST(n AS VARCHAR) AS line FROM sizes
UNION ALL
SELECT 'tuple' AS style, seed, '(' || CAST(seed AS VARCHAR) || ',' || CAST(n AS VARCHAR) || ')' FROM sizes
"""

DEPTH_HISTOGRAM_SQL = _bfs(8) + """
SELECT seed, depth, count(*) AS n FROM state WHERE seed IS NOT NULL GROUP BY seed, depth
"""

EDGE_CUT_SQL = _bfs(8) + """,
part AS (SELECT vertex_id, coalesce(seed, -1) AS p FROM state)
SELECT coalesce(a.p, -1) AS src_seed, coalesce(b.p, -1) AS dst_seed, count(*) AS edges
FROM edges e LEFT JOIN part a ON e.src = a.vertex_id LEFT JOIN part b ON e.dst = b.vertex_id
GROUP BY ALL
"""

ROUND_STATES_SQL = f"""WITH RECURSIVE {_GRAPH},
bfs(id, seed, depth) AS (
  SELECT vertex_id, vertex_id, 0 FROM seeds
  UNION
  SELECT e.dst, b.seed, b.depth + 1 FROM bfs b JOIN edges e ON e.src = b.id WHERE b.depth < 8
),
rounds AS (SELECT CAST(range AS INTEGER) AS r FROM range(0, 9)),
best AS (SELECT r.r, b.id, min(b.depth) AS depth FROM rounds r JOIN bfs b ON b.depth <= r.r GROUP BY r.r, b.id),
lab AS (
  SELECT best.r, best.id, min(b.seed) AS seed, best.depth
  FROM best JOIN bfs b ON b.id = best.id AND b.depth = best.depth
  GROUP BY best.r, best.id, best.depth
),
verts AS (SELECT r.r, d.id FROM rounds r CROSS JOIN declared d UNION SELECT r, id FROM lab)
SELECT v.r AS round, v.id AS vertex_id, lab.seed, CAST(lab.depth AS INTEGER) AS depth
FROM verts v LEFT JOIN lab ON v.r = lab.r AND v.id = lab.id
"""

EDGE_ENTRIES_SQL = """
SELECT src, dst, count(*) AS entries
FROM (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency)
WHERE dst IS NOT NULL
GROUP BY src, dst
"""

MERGED_LINES_SQL = """
SELECT vertex_id, min(line_no) AS line_no, CAST(count(*) AS INTEGER) AS lines,
       list_sort(list_distinct(flatten(list(coalesce(neighbors, []))))) AS neighbors
FROM adjacency GROUP BY vertex_id
"""

DEGREES_SQL = f"""WITH {_GRAPH},
outd AS (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src),
ind AS (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst),
ids AS (SELECT id FROM declared UNION SELECT id FROM outd UNION SELECT id FROM ind)
SELECT ids.id AS vertex_id,
       coalesce(outd.out_degree, 0) AS out_degree,
       coalesce(ind.in_degree, 0) AS in_degree,
       ids.id IN (SELECT id FROM declared) AS declared
FROM ids LEFT JOIN outd ON ids.id = outd.id LEFT JOIN ind ON ids.id = ind.id
"""

TOP_HUBS_SQL = f"""WITH {_GRAPH},
ind AS (SELECT dst AS vertex_id, count(*) AS in_degree FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, vertex_id) AS INTEGER) AS rank,
       vertex_id, in_degree
FROM ind ORDER BY in_degree DESC, vertex_id LIMIT 20
"""

UNDECLARED_SQL = f"""WITH {_GRAPH},
ent AS (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency)
SELECT dst AS vertex_id, count(DISTINCT src) AS referrers, count(*) AS entries
FROM ent
WHERE dst IS NOT NULL AND dst NOT IN (SELECT id FROM declared)
GROUP BY dst
"""

LINE_QUALITY_SQL = f"""WITH {_GRAPH},
ent AS (SELECT unnest(neighbors) AS dst FROM adjacency),
und AS (SELECT count(*) AS undeclared_entries FROM ent
        WHERE dst IS NOT NULL AND dst NOT IN (SELECT id FROM declared))
SELECT count(*) AS lines,
       count(DISTINCT vertex_id) AS vertices,
       count(*) - count(DISTINCT vertex_id) AS extra_lines,
       count(*) FILTER (WHERE neighbors IS NULL) AS null_lists,
       count(*) FILTER (WHERE len(neighbors) = 0) AS empty_lists,
       CAST(coalesce(sum(len(neighbors) - len(list_filter(neighbors, lambda v: v IS NOT NULL))), 0) AS BIGINT)
         AS null_entries,
       CAST(coalesce(sum(len(list_filter(neighbors, lambda v: v = vertex_id))), 0) AS BIGINT) AS self_loops,
       (SELECT undeclared_entries FROM und) AS undeclared_entries,
       CAST(coalesce(sum(len(list_filter(neighbors, lambda v: v IS NOT NULL))
                         - len(list_distinct(neighbors))), 0) AS BIGINT) AS repeated_entries
FROM adjacency
"""

TRIANGLES_SQL = """
WITH e AS (
  SELECT DISTINCT vertex_id AS a, b FROM (SELECT vertex_id, unnest(neighbors) AS b FROM adjacency)
  WHERE b IS NOT NULL
),
l AS (SELECT a, b FROM e WHERE a <> b UNION SELECT b, a FROM e WHERE a <> b),
t AS (
  SELECT x.a AS a, x.b AS b, y.b AS c
  FROM l x JOIN l y ON x.b = y.a AND y.b > x.b JOIN l z ON z.a = x.a AND z.b = y.b WHERE x.b > x.a
),
corners AS (
  SELECT v, count(*) AS n FROM (SELECT a AS v FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY v
),
verts AS (SELECT vertex_id AS v FROM adjacency UNION SELECT b FROM e),
degrees AS (SELECT a AS v, count(*) AS d FROM l GROUP BY a)
SELECT v AS vertex_id, coalesce(d, 0) AS links, coalesce(n, 0) AS triangles,
       CASE WHEN d > 1 THEN 2 * coalesce(n, 0) / CAST(d * (d - 1) AS DOUBLE) END AS clustering
FROM verts LEFT JOIN degrees USING (v) LEFT JOIN corners USING (v)
"""
