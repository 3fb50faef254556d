-- Who damaged each victim in the ten seconds before the kill.
WITH k AS (SELECT * FROM kill_feed JOIN kill_matches USING (seq)),
     h AS (SELECT * FROM damage_feed JOIN damage_matches USING (seq))
SELECT k.seq, k.match_id, k.victim, h.attacker,
       CASE WHEN h.attacker = k.victim THEN 'victim' WHEN h.attacker = k.killer THEN 'killer'
            WHEN list_contains(k.assistants, h.attacker) THEN 'assistant' ELSE 'unlisted' END AS role,
       count(*) AS hits, sum(h.damage_amount)::BIGINT AS damage
FROM k JOIN h ON h.match_id = k.match_id AND h.target = k.victim
  AND h.ts BETWEEN k.ts - INTERVAL 10 SECOND AND k.ts
WHERE h.damage_amount IS NOT NULL
GROUP BY ALL
