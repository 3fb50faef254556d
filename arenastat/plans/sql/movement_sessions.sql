-- Sessions per player, split at gaps of more than 60 s.
WITH p AS (SELECT * FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
s AS (
  SELECT player, ts, seq, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 60000000 THEN 1 ELSE 0 END AS opens
  FROM p WINDOW w AS (PARTITION BY player ORDER BY ts, seq)
), n AS (
  SELECT *, sum(opens) OVER (PARTITION BY player ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM s
)
SELECT player, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS points,
       coalesce(sum(CASE WHEN opens = 0 THEN sqrt(dx * dx + dy * dy) END), 0.0) AS distance
FROM n GROUP BY player, session
