"""Reference SQL for the point-table queries (DuckDB over table views)."""

FIRST_ARRIVALS_SQL = """
SELECT point_id, batch_id, x, y, observed_at, loaded_at, copies
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY point_id
                            ORDER BY loaded_at, observed_at, batch_id, x NULLS LAST, y NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY point_id) AS copies
  FROM points
)
WHERE rn = 1
"""

BATCH_QUALITY_SQL = """
SELECT batch_id,
       count(*) AS rows,
       count(DISTINCT point_id) AS ids,
       count(*) - count(DISTINCT point_id) AS repeats,
       count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_coord,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL
                        AND NOT (isfinite(x) AND isfinite(y))) AS nonfinite,
       count(*) FILTER (WHERE loaded_at > observed_at + INTERVAL 1 HOUR) AS late
FROM points
GROUP BY batch_id
"""
