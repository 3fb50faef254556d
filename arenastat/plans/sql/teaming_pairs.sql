-- Seconds that two players of a match shared and stood close, and the damage between them.
WITH s AS (
  SELECT match_id, player, date_trunc('second', ts) AS sec, arg_max({'x': x, 'y': y}, (ts, seq)) AS p
  FROM movement_feed JOIN movement_matches USING (seq)
  WHERE match_id IS NOT NULL AND ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), c AS (
  SELECT a.match_id, a.player AS player_a, b.player AS player_b, count(*) AS seconds_shared,
         count(*) FILTER (sqrt((a.p.x - b.p.x) * (a.p.x - b.p.x) + (a.p.y - b.p.y) * (a.p.y - b.p.y)) <= 50) AS seconds_close
  FROM s a JOIN s b ON a.match_id = b.match_id AND a.sec = b.sec AND a.player < b.player GROUP BY ALL
), h AS (
  SELECT match_id, least(attacker, target) AS player_a, greatest(attacker, target) AS player_b, sum(damage_amount) AS d
  FROM damage_feed JOIN damage_matches USING (seq) WHERE attacker <> target GROUP BY ALL
)
SELECT c.*, coalesce(d, 0)::BIGINT AS damage_between FROM c LEFT JOIN h USING (match_id, player_a, player_b)
