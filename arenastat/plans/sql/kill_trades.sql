-- Per killer: kills, and kills after which the killer died within 5 s (a later report naming them as victim).
WITH k AS (
  SELECT seq, ts, killer, victim FROM kill_feed
  WHERE ts IS NOT NULL AND killer IS NOT NULL AND victim IS NOT NULL AND killer <> victim
), d AS (SELECT seq, ts, victim FROM kill_feed WHERE ts IS NOT NULL AND victim IS NOT NULL)
SELECT k.killer, count(*)::BIGINT AS kills,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM d WHERE d.victim = k.killer AND (d.ts, d.seq) > (k.ts, k.seq)
                           AND epoch_us(d.ts) - epoch_us(k.ts) <= 5000000
       ))::BIGINT AS traded_kills
FROM k GROUP BY k.killer
