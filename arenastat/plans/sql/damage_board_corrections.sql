-- Top-three boards with and without late hits (over 5 s behind the largest earlier ts), where they differ.
WITH c AS (
  SELECT *, coalesce(epoch_us(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts) > 5000000, false) AS late
  FROM damage_feed WHERE ts IS NOT NULL AND damage_amount IS NOT NULL
), h AS (
  SELECT *, (epoch_us(ts) // 10000000 - i) * 10 AS ws FROM c, range(3) r(i)
), t AS (
  SELECT ws, attacker, live, sum(damage_amount)::BIGINT AS total, min((ts, seq)) AS f
  FROM h, (VALUES (true), (false)) v(live) WHERE NOT (live AND late) GROUP BY ws, attacker, live
), b AS (
  SELECT *, row_number() OVER (PARTITION BY ws, live ORDER BY total DESC, f) AS rank FROM t
)
SELECT to_timestamp(k.ws) AS window_start, to_timestamp(k.ws + 30) AS window_end, k.rank::INTEGER AS rank,
  p.attacker AS published_attacker, p.total AS published_damage, k.attacker AS corrected_attacker, k.total AS corrected_damage
FROM (SELECT * FROM b WHERE NOT live AND rank <= 3) k
LEFT JOIN (SELECT * FROM b WHERE live AND rank <= 3) p ON p.ws = k.ws AND p.rank = k.rank
WHERE (p.attacker, p.total) IS DISTINCT FROM (k.attacker, k.total)
