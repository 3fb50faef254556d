-- Rows, missing ts, late rows, largest lag and repeated deliveries per feed.
WITH f AS (
  SELECT 'kills' AS feed, seq, ts, md5(concat_ws('|', ts, killer, victim, assistants::VARCHAR, killer IS NULL, victim IS NULL, assistants IS NULL, ts IS NULL)) AS content FROM kill_feed
  UNION ALL SELECT 'damage', seq, ts, md5(concat_ws('|', ts, attacker, target, damage_amount, ability, target IS NULL, damage_amount IS NULL, ability IS NULL, ts IS NULL)) FROM damage_feed
  UNION ALL SELECT 'movement', seq, ts, md5(concat_ws('|', ts, player, x, y, x IS NULL, y IS NULL, ts IS NULL)) FROM movement_feed
), c AS (
  SELECT feed, ts, max(ts) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ts
  FROM f WHERE ts IS NOT NULL
), late AS (
  SELECT feed, count(*) FILTER (WHERE epoch_us(clock_ts) - epoch_us(ts) > 5000000)::BIGINT AS late_rows,
         max((epoch_us(clock_ts) - epoch_us(ts)) / 1e6) FILTER (WHERE epoch_us(clock_ts) - epoch_us(ts) > 5000000) AS max_lag_seconds
  FROM c GROUP BY feed
), base AS (
  SELECT feed, count(*)::BIGINT AS rows, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS null_ts,
         (count(*) - count(DISTINCT content))::BIGINT AS repeats FROM f GROUP BY feed
)
SELECT base.feed, rows, null_ts, coalesce(late_rows, 0)::BIGINT AS late_rows, max_lag_seconds, repeats
FROM base LEFT JOIN late USING (feed)
