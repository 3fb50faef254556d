-- Distinct names equal after NFC, trimming and lower-casing.
WITH n AS (
  SELECT unnest([killer, victim] || coalesce(assistants, [])) AS name FROM kill_feed
  UNION ALL SELECT unnest([attacker, target]) FROM damage_feed
  UNION ALL SELECT player FROM movement_feed
  UNION ALL SELECT player FROM player_roster
), d AS (SELECT DISTINCT name FROM n WHERE name IS NOT NULL)
SELECT lower(trim(nfc_normalize(name))) AS norm_name, list_sort(list(name)) AS names,
       count(*) FILTER (WHERE name IN (SELECT player FROM player_roster))::BIGINT AS roster_names
FROM d GROUP BY 1 HAVING count(*) >= 2
