-- Leaderboard console line of every window.
WITH h AS (
  SELECT *, (epoch_us(ts) // 10000000 - i) * 10 AS ws
  FROM damage_feed, range(3) r(i) WHERE ts IS NOT NULL AND damage_amount IS NOT NULL
), t AS (SELECT ws, attacker, sum(damage_amount)::BIGINT AS total_damage, min((ts, seq)) AS f FROM h GROUP BY ws, attacker),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY total_damage DESC, f) AS rank FROM t),
g AS (
  SELECT ws, max(CASE WHEN rank = 1 THEN attacker || ' (' || total_damage || ')' END) AS top,
         string_agg(attacker || ':' || total_damage, '  ' ORDER BY rank) FILTER (WHERE rank BETWEEN 2 AND 3) AS rest
  FROM r WHERE rank <= 3 GROUP BY ws
)
SELECT to_timestamp(ws) AS window_start,
       '[DMG 30s] TOP: ' || top || CASE WHEN rest IS NULL THEN '' ELSE '   | ' || rest END AS line
FROM g
