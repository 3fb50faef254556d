-- Top and mean speed per player over steps with a positive time gap.
WITH p AS (SELECT * FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
s AS (
  SELECT player, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy,
         (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS gap FROM p
  WINDOW w AS (PARTITION BY player ORDER BY ts, seq)
)
SELECT player, max(sqrt(dx * dx + dy * dy) / gap) AS max_speed,
       sum(sqrt(dx * dx + dy * dy)) / sum(gap) AS mean_speed, count(*)::BIGINT AS steps
FROM s WHERE gap > 0 GROUP BY player
