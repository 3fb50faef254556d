-- Path length and point count per player over the whole history.
WITH p AS (SELECT * FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
s AS (
  SELECT player, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy FROM p
  WINDOW w AS (PARTITION BY player ORDER BY ts, seq)
)
SELECT player, coalesce(sum(sqrt(dx * dx + dy * dy)), 0.0) AS distance, count(*)::BIGINT AS points
FROM s GROUP BY player
