-- First delivery of each position tick.
SELECT min(seq) AS seq, ts, player, x, y FROM movement_feed GROUP BY ts, player, x, y
