WITH RECURSIVE letters AS (
    SELECT DISTINCT message_id, publish_time, replay_of, CAST(coalesce(attempts, 0) AS BIGINT) AS attempts
    FROM dead_letters
),
links AS (
    SELECT child.message_id, child.attempts, parent.message_id AS parent_id
    FROM letters AS child
    JOIN letters AS parent ON child.replay_of = parent.message_id AND parent.publish_time < child.publish_time
),
paths (message_id, root_id, first_published, hops, total_attempts, broken) AS (
    SELECT message_id, message_id, publish_time, 0, attempts, replay_of IS NOT NULL
    FROM letters ANTI JOIN links USING (message_id)
    UNION ALL
    SELECT links.message_id, root_id, first_published, hops + 1, total_attempts + attempts, broken
    FROM paths JOIN links ON links.parent_id = paths.message_id
)
SELECT *, message_id NOT IN (SELECT parent_id FROM links) AS is_last FROM paths
