-- Picks, wins and win rate per hero of the catalog.
WITH k AS (
  SELECT match_id, killer, count(*) AS n FROM kill_feed JOIN kill_matches USING (seq)
  WHERE match_id IS NOT NULL AND killer IS NOT NULL GROUP BY ALL
), w AS (
  SELECT match_id, killer FROM k QUALIFY n = max(n) OVER (PARTITION BY match_id)
)
SELECT c.hero, count(p.match_id) AS picks, count(w.killer) AS wins,
       CASE WHEN count(p.match_id) > 0 THEN count(w.killer) / count(p.match_id) END AS win_rate
FROM (SELECT DISTINCT hero FROM hero_abilities) c
LEFT JOIN match_players p ON lower(p.hero) = lower(c.hero)
LEFT JOIN w ON w.match_id = p.match_id AND w.killer = p.player
GROUP BY c.hero
