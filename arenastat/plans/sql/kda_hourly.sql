-- Kills, deaths, assists and ratio per player and UTC hour.
WITH d AS (
  SELECT ts, killer AS player, 1 AS k, 0 AS de, 0 AS a FROM kill_feed
  UNION ALL SELECT ts, victim, 0, 1, 0 FROM kill_feed
  UNION ALL SELECT ts, unnest(assistants), 0, 0, 1 FROM kill_feed
), t AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, player,
         sum(k)::BIGINT AS kills, sum(de)::BIGINT AS deaths, sum(a)::BIGINT AS assists
  FROM d WHERE player IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT *, printf('%.2f', (kills + assists / 2.0) / greatest(deaths, 1))::DOUBLE AS ratio FROM t
