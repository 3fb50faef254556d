-- Damage received per target.
SELECT target, count(*)::BIGINT AS hits_taken, sum(damage_amount)::BIGINT AS damage_taken,
       count(DISTINCT attacker)::BIGINT AS attackers
FROM damage_feed WHERE target IS NOT NULL AND damage_amount IS NOT NULL GROUP BY target
