-- Failed shape checks per kill report, in a fixed order.
WITH c AS (
  SELECT seq, list_filter([
    CASE WHEN killer IS NULL THEN 'killer_null' END,
    CASE WHEN victim IS NULL THEN 'victim_null' END,
    CASE WHEN assistants IS NULL THEN 'assistants_null' END,
    CASE WHEN killer = victim THEN 'self_kill' END,
    CASE WHEN list_contains(assistants, killer) THEN 'killer_assists' END,
    CASE WHEN list_contains(assistants, victim) THEN 'victim_assists' END,
    CASE WHEN len(list_filter(assistants, lambda a: a IS NOT NULL)) > len(list_distinct(assistants)) THEN 'repeated_assistant' END,
    CASE WHEN len(assistants) > 2 THEN 'many_assistants' END
  ], lambda x: x IS NOT NULL) AS issues FROM kill_feed
)
SELECT * FROM c WHERE len(issues) > 0
