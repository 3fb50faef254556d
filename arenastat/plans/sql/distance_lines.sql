-- Distance console line of every player and 20 s window.
WITH p AS (
  SELECT *, (epoch_us(ts) // 20000000) * 20 AS ws
  FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), s AS (
  SELECT *, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy FROM p
  WINDOW w AS (PARTITION BY player, ws ORDER BY ts, seq)
), t AS (SELECT ws, player, coalesce(sum(sqrt(dx * dx + dy * dy)), 0.0) AS distance FROM s GROUP BY ws, player)
SELECT to_timestamp(ws) AS window_start, player,
       '[DIST 20s] ' || player || repeat(' ', greatest(0, 10 - length(player))) || ' moved ' || printf('%.1f', distance) || ' units' AS line
FROM t
