-- Damage, hits and first hit per attacker in 30 s windows sliding by 10 s.
WITH h AS (
  SELECT *, (epoch_us(ts) // 10000000 - i) * 10 AS ws
  FROM damage_feed, range(3) r(i) WHERE ts IS NOT NULL AND damage_amount IS NOT NULL
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 30) AS window_end, attacker,
       sum(damage_amount)::BIGINT AS total_damage, count(*)::BIGINT AS hits,
       arg_min(ts, (ts, seq)) AS first_seen_ts, arg_min(seq, (ts, seq)) AS first_seen_seq
FROM h GROUP BY ws, attacker
