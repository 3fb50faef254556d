-- Boards before and from 2026-01-02 21:00 UTC merged: left attackers in left order, then right-only ones.
WITH h AS (
  SELECT *, CASE WHEN ts < TIMESTAMPTZ '2026-01-02 21:00:00+00' THEN 0 ELSE 1 END AS side
  FROM damage_feed WHERE ts IS NOT NULL AND damage_amount IS NOT NULL
), b AS (SELECT attacker, side, sum(damage_amount) AS total, min((ts, seq)) AS f FROM h GROUP BY attacker, side),
m AS (SELECT attacker, sum(total)::BIGINT AS total_damage, min((side, f)) AS o FROM b GROUP BY attacker)
SELECT attacker, total_damage, (row_number() OVER (ORDER BY o))::INTEGER AS board_order FROM m
