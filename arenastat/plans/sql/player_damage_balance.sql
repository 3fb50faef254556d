-- Damage dealt, taken and net per player name.
WITH s AS (
  SELECT attacker AS player, damage_amount AS dealt, 0 AS taken FROM damage_feed WHERE damage_amount IS NOT NULL
  UNION ALL
  SELECT target, 0, damage_amount FROM damage_feed WHERE damage_amount IS NOT NULL
)
SELECT player, sum(dealt)::BIGINT AS dealt, sum(taken)::BIGINT AS taken, (sum(dealt) - sum(taken))::BIGINT AS net
FROM s WHERE player IS NOT NULL GROUP BY player
