-- The movement log line of every complete position.
SELECT seq, '[MOV] ' || player || ' -> (' || printf('%.1f', x) || ', ' || printf('%.1f', y) || ') @ ' ||
       strftime(ts, '%H:%M:%S') AS line
FROM movement_feed WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
