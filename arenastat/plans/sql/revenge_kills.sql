-- Per killer: kills of a player who had killed them earlier by (ts, seq).
WITH f AS (
  SELECT seq, ts, killer, victim FROM kill_feed
  WHERE ts IS NOT NULL AND killer IS NOT NULL AND victim IS NOT NULL AND killer <> victim
)
SELECT a.killer, count(*)::BIGINT AS kills,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM f b WHERE b.killer = a.victim AND b.victim = a.killer AND (b.ts, b.seq) < (a.ts, a.seq)
       ))::BIGINT AS revenge_kills
FROM f a GROUP BY a.killer
