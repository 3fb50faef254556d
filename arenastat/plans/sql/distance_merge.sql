-- Trackers before and from 2026-01-02 21:00 UTC, merged without the joining segment.
WITH p AS (
  SELECT *, CASE WHEN ts < TIMESTAMPTZ '2026-01-02 21:00:00+00' THEN 0 ELSE 1 END AS side
  FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), s AS (
  SELECT player, side, ts, seq, x, y, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy FROM p
  WINDOW w AS (PARTITION BY player, side ORDER BY ts, seq)
), t AS (
  SELECT player, side, coalesce(sum(sqrt(dx * dx + dy * dy)), 0.0) AS distance,
         arg_max(x, (ts, seq)) AS lx, arg_max(y, (ts, seq)) AS ly FROM s GROUP BY player, side
)
SELECT player, sum(distance) AS distance, arg_max(lx, side) AS last_x, arg_max(ly, side) AS last_y FROM t GROUP BY player
