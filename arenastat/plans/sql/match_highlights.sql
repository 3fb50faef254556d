-- Best reel of up to three clips per match, found by trying every choice.
WITH k AS (
  SELECT DISTINCT match_id, ts, killer, victim, assistants FROM kill_feed JOIN kill_matches USING (seq)
  WHERE match_id IS NOT NULL AND ts IS NOT NULL
), c AS (
  SELECT s.match_id, s.ts, count(*) AS n FROM (SELECT DISTINCT match_id, ts FROM k) s
  JOIN k ON k.match_id = s.match_id AND k.ts >= s.ts AND k.ts < s.ts + INTERVAL 20 SECOND GROUP BY ALL
), two AS (
  SELECT a.match_id, a.ts AS t1, a.n AS n1, b.ts AS t2, b.n AS n2
  FROM c a JOIN c b ON a.match_id = b.match_id AND b.ts >= a.ts + INTERVAL 20 SECOND
), picks AS (
  SELECT match_id, n AS total, [ts] AS starts, [n] AS counts FROM c
  UNION ALL SELECT match_id, n1 + n2, [t1, t2], [n1, n2] FROM two
  UNION ALL SELECT match_id, n1 + n2 + n, [t1, t2, ts], [n1, n2, n]
  FROM two JOIN c USING (match_id) WHERE ts >= t2 + INTERVAL 20 SECOND
), most AS (
  SELECT match_id, max(total) AS total FROM picks GROUP BY ALL
), best AS (
  SELECT match_id, min((len(starts), starts, counts)) AS pick FROM picks JOIN most USING (match_id, total) GROUP BY ALL
), clips AS (
  SELECT match_id, unnest(range(1, len(pick[2]) + 1)) AS i, pick[2] AS starts, pick[3] AS counts FROM best
)
SELECT match_id, i::INT AS clip, starts[i] AS clip_start, starts[i] + INTERVAL 20 SECOND AS clip_end, counts[i]::BIGINT AS kills
FROM clips
