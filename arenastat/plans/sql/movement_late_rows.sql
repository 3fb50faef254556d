-- Positions more than 5 s behind the player's largest earlier ts (by seq).
WITH h AS (SELECT * FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
c AS (SELECT seq, ts, player, max(ts) OVER (PARTITION BY player ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ts FROM h)
SELECT seq, ts, player, clock_ts, (epoch_us(clock_ts) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM c WHERE epoch_us(clock_ts) - epoch_us(ts) > 5000000
