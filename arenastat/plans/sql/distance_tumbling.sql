-- Path length and last position per player and 20 s tumbling window.
WITH p AS (
  SELECT *, (epoch_us(ts) // 20000000) * 20 AS ws
  FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), s AS (
  SELECT *, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy FROM p
  WINDOW w AS (PARTITION BY player, ws ORDER BY ts, seq)
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 20) AS window_end, player,
       coalesce(sum(sqrt(dx * dx + dy * dy)), 0.0) AS distance,
       arg_max(x, (ts, seq)) AS last_x, arg_max(y, (ts, seq)) AS last_y
FROM s GROUP BY ws, player
