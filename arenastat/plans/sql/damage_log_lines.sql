-- The damage log line of every complete hit.
SELECT seq, '[DMG] ' || attacker || ' -> ' || target || ' (' || ability || ', ' || damage_amount::VARCHAR ||
       ') @ ' || strftime(ts, '%H:%M:%S') AS line
FROM damage_feed
WHERE ts IS NOT NULL AND attacker IS NOT NULL AND target IS NOT NULL AND damage_amount IS NOT NULL AND ability IS NOT NULL
