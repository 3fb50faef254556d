-- Bursts of two or more kills by one killer with at most 10 s between kills.
WITH k AS (SELECT seq, ts, killer FROM kill_feed WHERE killer IS NOT NULL AND ts IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 10000000 THEN 1 ELSE 0 END AS opens
  FROM k WINDOW w AS (PARTITION BY killer ORDER BY ts, seq)
), b AS (SELECT *, sum(opens) OVER (PARTITION BY killer ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS burst FROM f)
SELECT killer, min(ts) AS burst_start, max(ts) AS burst_end, count(*)::BIGINT AS kills
FROM b GROUP BY killer, burst HAVING count(*) >= 2
