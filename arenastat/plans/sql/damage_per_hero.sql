-- Damage per hero through the ability catalog; unmatched abilities under hero null.
SELECT a.hero, count(*)::BIGINT AS hits, sum(d.damage_amount)::BIGINT AS total_damage,
       count(DISTINCT d.attacker)::BIGINT AS attackers
FROM damage_feed d LEFT JOIN hero_abilities a ON d.ability = a.ability
WHERE d.damage_amount IS NOT NULL GROUP BY a.hero
