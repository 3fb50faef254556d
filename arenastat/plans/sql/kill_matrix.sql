-- Kills per (killer, victim) pair.
SELECT killer, victim, count(*)::BIGINT AS kills FROM kill_feed
WHERE killer IS NOT NULL AND victim IS NOT NULL GROUP BY 1, 2
