-- Distinct players and rows per UTC minute.
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
       count(DISTINCT player)::BIGINT AS players, count(*)::BIGINT AS points
FROM movement_feed WHERE ts IS NOT NULL GROUP BY 1
