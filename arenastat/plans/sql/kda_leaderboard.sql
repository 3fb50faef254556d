-- Ten best players by ratio, then kills, then name.
WITH d AS (
  SELECT killer AS player, 1 AS k, 0 AS de, 0 AS a FROM kill_feed
  UNION ALL SELECT victim, 0, 1, 0 FROM kill_feed
  UNION ALL SELECT unnest(assistants), 0, 0, 1 FROM kill_feed
), t AS (
  SELECT player, sum(k)::BIGINT AS kills, sum(de)::BIGINT AS deaths, sum(a)::BIGINT AS assists
  FROM d WHERE player IS NOT NULL GROUP BY player
), r AS (
  SELECT *, printf('%.2f', (kills + assists / 2.0) / greatest(deaths, 1))::DOUBLE AS ratio FROM t
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY ratio DESC, kills DESC, player COLLATE "C" ASC))::INTEGER AS rank,
         player, kills, deaths, assists, ratio FROM r
) WHERE rank <= 10
