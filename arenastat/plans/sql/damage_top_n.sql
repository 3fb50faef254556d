-- Three attackers with the highest all-time damage; ties to the earliest first hit.
WITH t AS (
  SELECT attacker, sum(damage_amount)::BIGINT AS total_damage, min((ts, seq)) AS f
  FROM damage_feed WHERE ts IS NOT NULL AND damage_amount IS NOT NULL GROUP BY attacker
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY total_damage DESC, f))::INTEGER AS rank, attacker, total_damage FROM t
) WHERE rank <= 3
