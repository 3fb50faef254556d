-- First delivery of each kill report.
SELECT min(seq) AS seq, ts, killer, victim, assistants FROM kill_feed GROUP BY ts, killer, victim, assistants
