-- Feed names not in the roster, their occurrences and the one roster name they normalise to.
WITH n AS (
  SELECT unnest([killer, victim] || coalesce(assistants, [])) AS name FROM kill_feed
  UNION ALL SELECT unnest([attacker, target]) FROM damage_feed
  UNION ALL SELECT player FROM movement_feed
), c AS (SELECT name, count(*)::BIGINT AS occurrences FROM n WHERE name IS NOT NULL GROUP BY name),
r AS (
  SELECT lower(trim(nfc_normalize(player))) AS norm, min(player) AS roster_match, count(*) AS k
  FROM player_roster GROUP BY 1
)
SELECT c.name, c.occurrences, CASE WHEN r.k = 1 THEN r.roster_match END AS roster_match
FROM c LEFT JOIN r ON lower(trim(nfc_normalize(c.name))) = r.norm
WHERE c.name NOT IN (SELECT player FROM player_roster)
