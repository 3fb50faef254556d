-- Failed checks per hit against the ability catalog, in a fixed order.
WITH c AS (
  SELECT d.seq, list_filter([
    CASE WHEN d.ts IS NULL THEN 'null_ts' END,
    CASE WHEN d.damage_amount IS NULL THEN 'null_amount' END,
    CASE WHEN d.target IS NULL THEN 'null_target' END,
    CASE WHEN d.target = d.attacker THEN 'self_hit' END,
    CASE WHEN a.ability IS NULL THEN 'unknown_ability' END,
    CASE WHEN d.damage_amount < a.min_damage THEN 'below_range' END,
    CASE WHEN d.damage_amount > a.max_damage THEN 'above_range' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM damage_feed d LEFT JOIN hero_abilities a ON d.ability = a.ability
)
SELECT * FROM c WHERE len(issues) > 0
