-- Longest and final kill streak per player, deltas ordered by (seq, pos).
WITH d AS (
  SELECT seq, 0 AS pos, killer AS player, 1 AS k, 0 AS de FROM kill_feed
  UNION ALL SELECT seq, 1, victim, 0, 1 FROM kill_feed
  UNION ALL SELECT seq, 1 + generate_subscripts(assistants, 1), unnest(assistants), 0, 0 FROM kill_feed
), c AS (
  SELECT *, sum(k) OVER w AS ck FROM d WHERE player IS NOT NULL
  WINDOW w AS (PARTITION BY player ORDER BY seq, pos ROWS UNBOUNDED PRECEDING)
), r AS (
  SELECT *, ck - coalesce(max(CASE WHEN de = 1 THEN ck END) OVER (PARTITION BY player ORDER BY seq, pos ROWS UNBOUNDED PRECEDING), 0) AS streak FROM c
)
SELECT player, max(streak)::BIGINT AS longest_streak, arg_max(streak, (seq, pos))::BIGINT AS final_streak FROM r GROUP BY player
