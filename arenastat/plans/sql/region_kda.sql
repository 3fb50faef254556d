-- KDA summed over the roster players of each home region.
WITH d AS (
  SELECT killer AS player, 1 AS k, 0 AS de, 0 AS a FROM kill_feed
  UNION ALL SELECT victim, 0, 1, 0 FROM kill_feed
  UNION ALL SELECT unnest(assistants), 0, 0, 1 FROM kill_feed
), t AS (SELECT player, sum(k) AS k, sum(de) AS de, sum(a) AS a FROM d WHERE player IS NOT NULL GROUP BY player),
g AS (
  SELECT r.home_region, count(*)::BIGINT AS players, coalesce(sum(t.k), 0)::BIGINT AS kills,
         coalesce(sum(t.de), 0)::BIGINT AS deaths, coalesce(sum(t.a), 0)::BIGINT AS assists
  FROM player_roster r LEFT JOIN t ON r.player = t.player GROUP BY r.home_region
)
SELECT *, printf('%.2f', (kills + assists / 2.0) / greatest(deaths, 1))::DOUBLE AS ratio FROM g
