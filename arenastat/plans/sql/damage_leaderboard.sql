-- Top three attackers per 30 s window sliding by 10 s; ties to the first hit in the window.
WITH h AS (
  SELECT *, (epoch_us(ts) // 10000000 - i) * 10 AS ws
  FROM damage_feed, range(3) r(i) WHERE ts IS NOT NULL AND damage_amount IS NOT NULL
), t AS (
  SELECT ws, attacker, sum(damage_amount)::BIGINT AS total_damage, min((ts, seq)) AS f FROM h GROUP BY ws, attacker
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, rank::INTEGER AS rank, attacker, total_damage
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY total_damage DESC, f) AS rank FROM t)
WHERE rank <= 3
