-- First delivery of each hit.
SELECT min(seq) AS seq, ts, attacker, target, damage_amount, ability FROM damage_feed
GROUP BY ts, attacker, target, damage_amount, ability
