-- All-time damage, hits and first hit per attacker.
SELECT attacker, sum(damage_amount)::BIGINT AS total_damage, count(*)::BIGINT AS hits,
       arg_min(ts, (ts, seq)) AS first_seen_ts, arg_min(seq, (ts, seq)) AS first_seen_seq
FROM damage_feed WHERE ts IS NOT NULL AND damage_amount IS NOT NULL GROUP BY attacker
