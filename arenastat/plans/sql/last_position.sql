-- Last position per player by (ts, seq).
SELECT player, arg_max(ts, (ts, seq)) AS last_ts, arg_max(x, (ts, seq)) AS last_x, arg_max(y, (ts, seq)) AS last_y
FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY player
