-- Leader and ordered runners-up of each window's top three.
WITH h AS (
  SELECT *, (epoch_us(ts) // 10000000 - i) * 10 AS ws
  FROM damage_feed, range(3) r(i) WHERE ts IS NOT NULL AND damage_amount IS NOT NULL
), t AS (SELECT ws, attacker, sum(damage_amount)::BIGINT AS total_damage, min((ts, seq)) AS f FROM h GROUP BY ws, attacker),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY total_damage DESC, f) AS rank FROM t)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end,
       max(CASE WHEN rank = 1 THEN attacker END) AS leader,
       max(CASE WHEN rank = 1 THEN total_damage END) AS leader_damage,
       coalesce(list({'attacker': attacker, 'total_damage': total_damage} ORDER BY rank) FILTER (WHERE rank BETWEEN 2 AND 3), []) AS runners_up
FROM r WHERE rank <= 3 GROUP BY ws
