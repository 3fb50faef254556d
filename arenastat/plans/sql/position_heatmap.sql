-- Ticks and distinct players per hour and 100 by 100 cell of the map.
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start,
       least(floor(x / 100), 9)::INTEGER AS cell_x, least(floor(y / 100), 9)::INTEGER AS cell_y,
       count(*)::BIGINT AS points, count(DISTINCT player)::BIGINT AS players
FROM movement_feed
WHERE ts IS NOT NULL AND x BETWEEN 0 AND 1000 AND y BETWEEN 0 AND 1000
GROUP BY 1, 2, 3
