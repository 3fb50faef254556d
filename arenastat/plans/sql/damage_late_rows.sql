-- Hits more than 5 s behind the largest earlier ts (by seq), one clock for all attackers.
WITH h AS (SELECT * FROM damage_feed WHERE ts IS NOT NULL AND damage_amount IS NOT NULL),
c AS (SELECT seq, ts, attacker, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ts FROM h)
SELECT seq, ts, attacker, clock_ts, (epoch_us(clock_ts) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM c WHERE epoch_us(clock_ts) - epoch_us(ts) > 5000000
