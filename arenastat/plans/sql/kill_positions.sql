-- Last positions of killer and victim in the five seconds before each kill.
WITH k AS (
  SELECT seq, match_id, ts, killer, victim FROM kill_feed JOIN kill_matches USING (seq)
  WHERE match_id IS NOT NULL AND ts IS NOT NULL
), m AS (
  SELECT match_id, player, ts, seq, x, y FROM movement_feed JOIN movement_matches USING (seq)
  WHERE x IS NOT NULL AND y IS NOT NULL
), a AS (
  SELECT k.seq, arg_max({'x': m.x, 'y': m.y}, (m.ts, m.seq)) AS p FROM k JOIN m
  ON m.match_id = k.match_id AND m.player = k.killer AND m.ts BETWEEN k.ts - INTERVAL 5 SECOND AND k.ts GROUP BY k.seq
), b AS (
  SELECT k.seq, arg_max({'x': m.x, 'y': m.y}, (m.ts, m.seq)) AS p FROM k JOIN m
  ON m.match_id = k.match_id AND m.player = k.victim AND m.ts BETWEEN k.ts - INTERVAL 5 SECOND AND k.ts GROUP BY k.seq
)
SELECT k.*, a.p.x AS killer_x, a.p.y AS killer_y, b.p.x AS victim_x, b.p.y AS victim_y,
       sqrt((a.p.x - b.p.x) * (a.p.x - b.p.x) + (a.p.y - b.p.y) * (a.p.y - b.p.y)) AS distance
FROM k LEFT JOIN a ON a.seq = k.seq LEFT JOIN b ON b.seq = k.seq
