-- Roster rows with all-time KDA, damage dealt and distance travelled.
WITH d AS (
  SELECT killer AS player, 1 AS k, 0 AS de, 0 AS a FROM kill_feed
  UNION ALL SELECT victim, 0, 1, 0 FROM kill_feed
  UNION ALL SELECT unnest(assistants), 0, 0, 1 FROM kill_feed
), kda AS (SELECT player, sum(k) AS kills, sum(de) AS deaths, sum(a) AS assists FROM d WHERE player IS NOT NULL GROUP BY player),
dealt AS (SELECT attacker AS player, sum(damage_amount) AS dealt FROM damage_feed WHERE ts IS NOT NULL AND damage_amount IS NOT NULL GROUP BY 1),
p AS (SELECT * FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT player, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy FROM p WINDOW w AS (PARTITION BY player ORDER BY ts, seq)),
dist AS (SELECT player, coalesce(sum(sqrt(dx * dx + dy * dy)), 0.0) AS distance FROM s GROUP BY player)
SELECT r.player, r.player_id, r.home_region, r.flagged,
       coalesce(kda.kills, 0)::BIGINT AS kills, coalesce(kda.deaths, 0)::BIGINT AS deaths, coalesce(kda.assists, 0)::BIGINT AS assists,
       CASE WHEN kda.player IS NULL THEN 0.0 ELSE printf('%.2f', (kda.kills + kda.assists / 2.0) / greatest(kda.deaths, 1))::DOUBLE END AS ratio,
       coalesce(dealt.dealt, 0)::BIGINT AS damage_dealt, coalesce(dist.distance, 0.0) AS distance
FROM player_roster r LEFT JOIN kda USING (player) LEFT JOIN dealt USING (player) LEFT JOIN dist USING (player)
