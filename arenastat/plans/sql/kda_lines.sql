-- KDA console line of every running snapshot.
WITH d AS (
  SELECT seq, 0 AS pos, killer AS player, 1 AS k, 0 AS de, 0 AS a FROM kill_feed
  UNION ALL SELECT seq, 1, victim, 0, 1, 0 FROM kill_feed
  UNION ALL SELECT seq, 1 + generate_subscripts(assistants, 1), unnest(assistants), 0, 0, 1 FROM kill_feed
), r AS (
  SELECT seq, pos::INTEGER AS pos, player, sum(k) OVER w AS kills, sum(de) OVER w AS deaths, sum(a) OVER w AS assists
  FROM d WHERE player IS NOT NULL
  WINDOW w AS (PARTITION BY player ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, pos, '[KDA] ' || player || repeat(' ', greatest(0, 10 - length(player))) ||
       ' K=' || kills::BIGINT || ' D=' || deaths::BIGINT || ' A=' || assists::BIGINT ||
       '  ratio=' || (printf('%.2f', (kills + assists / 2.0) / greatest(deaths, 1))::DOUBLE)::VARCHAR AS line
FROM r
