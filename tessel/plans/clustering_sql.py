"""Reference SQL for the clustering queries (DuckDB over table views).

Point rows get a row number so that repeated rows stay separate; each point
is paired with every centroid of the default set and the nearest one is the
first by ``(dist, pos)``. The multi-round query unrolls one CTE per round.
"""

_BASE = """
pts AS (
  SELECT row_number() OVER () AS rid, point_id, batch_id, x, y
  FROM points WHERE isfinite(x) AND isfinite(y)
),
c0 AS (SELECT pos, cx, cy FROM centroid_sets WHERE set_name = 'grid_10x10')
"""


def _nearest(points: str, cents: str, name: str) -> str:
    return f"""
{name}_d AS (
  SELECT p.*, c.pos, c.cx, c.cy,
         sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist
  FROM {points} p CROSS JOIN {cents} c
),
{name}_r AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, pos) AS rn FROM {name}_d
),
{name} AS (SELECT * FROM {name}_r WHERE rn = 1)
"""


_NEAREST = f"WITH {_BASE}, {_nearest('pts', 'c0', 'near')}"

POINT_CENTROID_DISTANCES_SQL = f"""
WITH {_BASE}
SELECT p.point_id, p.x, p.y, c.pos,
       sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist
FROM pts p CROSS JOIN c0 c
"""

NEAREST_LABELS_SQL = f"""{_NEAREST}
SELECT point_id, batch_id, x, y, pos FROM near
"""

CLUSTER_MEANS_SQL = f"""{_NEAREST}
SELECT pos, avg(x) AS cx, avg(y) AS cy, count(*) AS n FROM near GROUP BY pos
"""

BATCH_CLUSTER_SUMS_SQL = f"""{_NEAREST}
SELECT batch_id, pos, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n
FROM near GROUP BY batch_id, pos
"""

MERGED_CLUSTER_MEANS_SQL = f"""{_NEAREST},
sums AS (SELECT batch_id, pos, sum(x) AS sx, sum(y) AS sy, count(*) AS n FROM near GROUP BY batch_id, pos)
SELECT pos, sum(sx) / sum(n) AS cx, sum(sy) / sum(n) AS cy, CAST(sum(n) AS BIGINT) AS n
FROM sums GROUP BY pos
"""

BATCH_CLUSTER_MEANS_SQL = f"""{_NEAREST}
SELECT batch_id, pos, avg(x) AS cx, avg(y) AS cy, count(*) AS n FROM near GROUP BY batch_id, pos
"""

CLUSTER_COST_SQL = f"""{_NEAREST}
SELECT pos, count(*) AS n, sum((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS sse, max(dist) AS max_dist
FROM near GROUP BY pos
"""

FAR_POINTS_SQL = f"""{_NEAREST}
SELECT point_id, batch_id, x, y, pos, dist FROM near WHERE dist > 25.0
"""

NEAREST_TWO_SQL = f"""
WITH {_BASE}, {_nearest('pts', 'c0', 'near')}
SELECT a.point_id, a.pos AS pos1, a.dist AS d1, b.pos AS pos2, b.dist AS d2, b.dist - a.dist AS margin
FROM near a LEFT JOIN near_r b ON a.rid = b.rid AND b.rn = 2
"""


def _rounds(r: int) -> str:
    parts = [f"WITH {_BASE}"]
    for k in range(1, r + 1):
        parts.append(", " + _nearest("pts", f"c{k - 1}", f"a{k}"))
        parts.append(f", c{k} AS (SELECT pos, avg(x) AS cx, avg(y) AS cy, count(*) AS n "
                     f"FROM a{k} GROUP BY pos)")
    parts.append(f"\nSELECT pos, cx, cy, n FROM c{r}\n")
    return "".join(parts)


FIVE_ROUND_CENTROIDS_SQL = _rounds(5)


def _set_rounds(r: int) -> str:
    parts = ["""WITH
pts AS (SELECT row_number() OVER () AS rid, x, y FROM points WHERE isfinite(x) AND isfinite(y)),
usable AS (
  SELECT set_name FROM centroid_sets GROUP BY set_name
  HAVING bool_and(coalesce(isfinite(cx) AND isfinite(cy), false))
),
s0 AS (SELECT set_name, pos, cx, cy FROM centroid_sets WHERE set_name IN (SELECT set_name FROM usable))"""]
    for k in range(1, r + 2):
        parts.append(f""",
n{k} AS (
  SELECT * FROM (
    SELECT p.rid, p.x, p.y, c.set_name, c.pos,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS d2,
           row_number() OVER (PARTITION BY p.rid, c.set_name
                              ORDER BY sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.pos) AS rn
    FROM pts p CROSS JOIN s{k - 1} c)
  WHERE rn = 1
)""")
        if k <= r:
            parts.append(f""",
s{k} AS (SELECT set_name, pos, avg(x) AS cx, avg(y) AS cy FROM n{k} GROUP BY set_name, pos)""")
    parts.append(f""",
res AS (
  SELECT u.set_name,
         (SELECT CAST(count(*) AS INTEGER) FROM s0 WHERE s0.set_name = u.set_name) AS k_start,
         (SELECT CAST(count(*) AS INTEGER) FROM s{r} WHERE s{r}.set_name = u.set_name) AS k_end,
         (SELECT sum(d2) FROM n{r + 1} WHERE n{r + 1}.set_name = u.set_name) AS sse
  FROM usable u
)
SELECT set_name, k_start, k_end, sse,
       set_name = (SELECT set_name FROM res ORDER BY sse, set_name LIMIT 1) AS best
FROM res
""")
    return "".join(parts)


BEST_SET_RANKING_SQL = _set_rounds(5)


def _trace(r: int) -> str:
    parts = [f"WITH {_BASE}"]
    for k in range(1, r + 1):
        parts.append(", " + _nearest("pts", f"c{k - 1}", f"a{k}"))
        parts.append(f", c{k} AS (SELECT pos, avg(x) AS cx, avg(y) AS cy FROM a{k} GROUP BY pos)")
    rows = []
    for k in range(1, r + 1):
        moved = ("CAST(NULL AS BIGINT)" if k == 1 else
                 f"(SELECT count(*) FROM a{k} JOIN a{k - 1} USING (rid) WHERE a{k}.pos <> a{k - 1}.pos)")
        rows.append(f"""SELECT {k} AS round,
       (SELECT CAST(count(*) AS INTEGER) FROM c{k - 1}) AS k_in,
       (SELECT CAST(count(*) AS INTEGER) FROM c{k}) AS k_out,
       {moved} AS moved,
       (SELECT sum((x - cx) * (x - cx) + (y - cy) * (y - cy)) FROM a{k}) AS sse,
       (SELECT max(sqrt((n.cx - o.cx) * (n.cx - o.cx) + (n.cy - o.cy) * (n.cy - o.cy)))
        FROM c{k} n JOIN c{k - 1} o USING (pos)) AS max_shift""")
    parts.append("\n" + "\nUNION ALL\n".join(rows) + "\n")
    return "".join(parts)


FIVE_ROUND_TRACE_SQL = _trace(5)


def _until_converged(cap: int) -> str:
    parts = [f"WITH {_BASE}"]
    for k in range(1, cap + 1):
        parts.append(", " + _nearest("pts", f"c{k - 1}", f"a{k}"))
        parts.append(f", c{k} AS (SELECT pos, avg(x) AS cx, avg(y) AS cy, count(*) AS n "
                     f"FROM a{k} GROUP BY pos)")
    moved = " UNION ALL ".join(
        f"SELECT {k} AS r, (SELECT count(*) FROM a{k} JOIN a{k - 1} USING (rid) "
        f"WHERE a{k}.pos <> a{k - 1}.pos) AS moved" for k in range(2, cap + 1))
    finals = " UNION ALL ".join(f"SELECT {k} AS r, pos, cx, cy, n FROM c{k}" for k in range(1, cap + 1))
    parts.append(f""",
moves AS ({moved}),
stop AS (SELECT coalesce((SELECT min(r) FROM moves WHERE moved = 0), {cap}) AS r),
finals AS ({finals})
SELECT pos, cx, cy, n, CAST(r AS INTEGER) AS rounds FROM finals WHERE r = (SELECT r FROM stop)
""")
    return "".join(parts)


CONVERGED_CENTROIDS_SQL = _until_converged(100)
