-- Per victim, the other player who killed them most; ties to the smallest first seq.
WITH p AS (
  SELECT victim, killer, count(*)::BIGINT AS kills, min(seq) AS first_seq FROM kill_feed
  WHERE killer IS NOT NULL AND victim IS NOT NULL AND killer <> victim GROUP BY 1, 2
)
SELECT victim, killer AS nemesis, kills FROM (
  SELECT *, row_number() OVER (PARTITION BY victim ORDER BY kills DESC, first_seq) AS rn FROM p
) WHERE rn = 1
