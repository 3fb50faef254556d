-- Steps over 30 units within 0.5 s of the previous position.
WITH p AS (SELECT * FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
s AS (
  SELECT seq, player, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS step,
         (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS gap_seconds
  FROM p WINDOW w AS (PARTITION BY player ORDER BY ts, seq)
)
SELECT * FROM s WHERE step > 30 AND gap_seconds <= 0.5
