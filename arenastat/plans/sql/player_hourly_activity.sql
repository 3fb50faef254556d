-- Kills, deaths, assists, hits, damage, positions and distance per player and UTC hour.
WITH d AS (
  SELECT ts, killer AS player, 1 AS k, 0 AS de, 0 AS a FROM kill_feed
  UNION ALL SELECT ts, victim, 0, 1, 0 FROM kill_feed
  UNION ALL SELECT ts, unnest(assistants), 0, 0, 1 FROM kill_feed
), kda AS (
  SELECT epoch_us(ts) // 3600000000 AS h, player, sum(k) AS kills, sum(de) AS deaths, sum(a) AS assists
  FROM d WHERE ts IS NOT NULL AND player IS NOT NULL GROUP BY 1, 2
), hits AS (
  SELECT epoch_us(ts) // 3600000000 AS h, attacker AS player, count(*) AS hits, sum(damage_amount) AS damage
  FROM damage_feed WHERE ts IS NOT NULL AND damage_amount IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT *, epoch_us(ts) // 3600000000 AS h FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), s AS (
  SELECT h, player, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy FROM p WINDOW w AS (PARTITION BY player, h ORDER BY ts, seq)
), paths AS (
  SELECT h, player, count(*) AS positions, coalesce(sum(sqrt(dx * dx + dy * dy)), 0.0) AS distance FROM s GROUP BY 1, 2
)
SELECT to_timestamp(h * 3600) AS window_start, player,
       coalesce(kills, 0)::BIGINT AS kills, coalesce(deaths, 0)::BIGINT AS deaths, coalesce(assists, 0)::BIGINT AS assists,
       coalesce(hits, 0)::BIGINT AS hits, coalesce(damage, 0)::BIGINT AS damage, coalesce(positions, 0)::BIGINT AS positions,
       coalesce(distance, 0.0) AS distance
FROM kda FULL JOIN hits USING (h, player) FULL JOIN paths USING (h, player)
