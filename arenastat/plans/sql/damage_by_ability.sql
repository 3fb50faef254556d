-- Hits and damage statistics per ability label as sent.
SELECT ability, count(*)::BIGINT AS hits, sum(damage_amount)::BIGINT AS total_damage,
       min(damage_amount) AS min_damage, max(damage_amount) AS max_damage
FROM damage_feed WHERE damage_amount IS NOT NULL GROUP BY ability
