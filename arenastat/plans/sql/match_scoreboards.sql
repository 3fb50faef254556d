-- Final scoreboard per match and name.
WITH k AS (
  SELECT match_id, killer, victim, assistants FROM kill_feed JOIN kill_matches USING (seq) WHERE match_id IS NOT NULL
), h AS (
  SELECT match_id, attacker, damage_amount, ts, seq FROM damage_feed JOIN damage_matches USING (seq)
  WHERE match_id IS NOT NULL AND ts IS NOT NULL AND damage_amount IS NOT NULL
), d AS (
  SELECT match_id, killer AS player, 1 AS k, 0 AS de, 0 AS a FROM k
  UNION ALL SELECT match_id, victim, 0, 1, 0 FROM k
  UNION ALL SELECT match_id, unnest(assistants), 0, 0, 1 FROM k
  UNION ALL SELECT match_id, player, 0, 0, 0 FROM match_players
  UNION ALL SELECT match_id, attacker, 0, 0, 0 FROM h
), t AS (
  SELECT match_id, player, sum(k)::BIGINT AS kills, sum(de)::BIGINT AS deaths, sum(a)::BIGINT AS assists
  FROM d WHERE player IS NOT NULL GROUP BY ALL
), g AS (
  SELECT match_id, attacker AS player, sum(damage_amount)::BIGINT AS total, min((ts, seq)) AS first FROM h GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY total DESC, first)::INT AS damage_rank FROM g
)
SELECT match_id, player, kills, deaths, assists,
       printf('%.2f', (kills + assists / 2.0) / greatest(deaths, 1))::DOUBLE AS ratio,
       coalesce(total, 0)::BIGINT AS total_damage, damage_rank,
       kills > 0 AND kills = max(kills) OVER (PARTITION BY match_id) AS winner
FROM t LEFT JOIN r USING (match_id, player)
