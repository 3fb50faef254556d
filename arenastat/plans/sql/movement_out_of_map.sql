-- Positions outside the 1000 by 1000 map.
SELECT seq, ts, player, x, y FROM movement_feed
WHERE x IS NOT NULL AND y IS NOT NULL AND (x < 0 OR x > 1000 OR y < 0 OR y > 1000)
