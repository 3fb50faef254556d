-- The kill log line of every complete kill report.
SELECT seq, '[KILL] ' || killer || ' -> ' || victim || ' (assists: ' ||
       CASE WHEN len(list_filter(coalesce(assistants, []), lambda a: a IS NOT NULL)) = 0 THEN 'none'
            ELSE array_to_string(list_filter(assistants, lambda a: a IS NOT NULL), ', ') END ||
       ') @ ' || strftime(ts, '%H:%M:%S') AS line
FROM kill_feed WHERE ts IS NOT NULL AND killer IS NOT NULL AND victim IS NOT NULL
