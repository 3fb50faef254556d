-- Step from each player's previous position, whole history ordered by (ts, seq).
WITH p AS (SELECT * FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
s AS (
  SELECT seq, player, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy FROM p
  WINDOW w AS (PARTITION BY player ORDER BY ts, seq)
)
SELECT seq, player, dx, dy, sqrt(dx * dx + dy * dy) AS step FROM s
