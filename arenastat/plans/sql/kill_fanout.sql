-- One stat delta per participant of each kill: killer (pos 0), victim (pos 1), assistants (pos 2 + index).
SELECT seq, pos::INTEGER AS pos, player, kills::INTEGER AS kills, deaths::INTEGER AS deaths, assists::INTEGER AS assists
FROM (
  SELECT seq, 0 AS pos, killer AS player, 1 AS kills, 0 AS deaths, 0 AS assists FROM kill_feed
  UNION ALL
  SELECT seq, 1, victim, 0, 1, 0 FROM kill_feed
  UNION ALL
  SELECT seq, 1 + generate_subscripts(assistants, 1), unnest(assistants), 0, 0, 1 FROM kill_feed
) d
WHERE player IS NOT NULL
