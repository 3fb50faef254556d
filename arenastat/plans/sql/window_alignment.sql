-- Attacker totals in 60 s windows sliding by 20 s, aligned to 00:00:07.
WITH h AS (
  SELECT *, ((epoch_us(ts) - 7000000) // 20000000 - i) * 20 + 7 AS ws
  FROM damage_feed, range(3) r(i) WHERE ts IS NOT NULL AND damage_amount IS NOT NULL
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, attacker,
       sum(damage_amount)::BIGINT AS total_damage, count(*)::BIGINT AS hits
FROM h GROUP BY ws, attacker
