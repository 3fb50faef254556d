-- Assist occurrences per (killer, assistant).
SELECT killer, assistant, count(*)::BIGINT AS assists FROM (
  SELECT killer, unnest(assistants) AS assistant FROM kill_feed WHERE killer IS NOT NULL
) WHERE assistant IS NOT NULL GROUP BY 1, 2
