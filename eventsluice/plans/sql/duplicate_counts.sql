WITH deliveries AS (
    FROM sale_messages UNION ALL FROM registration_messages UNION ALL FROM other_messages
),
messages AS (
    SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subscription, payload ORDER BY publish_time, message_id) AS sending
    FROM messages
)
SELECT
    subscription,
    CAST(timezone('UTC', publish_time) AS DATE) AS publish_day,
    CAST(sum(copies) AS BIGINT) AS deliveries,
    count(*) AS messages,
    CAST(sum(copies - 1) AS BIGINT) AS redeliveries,
    count(*) FILTER (sending > 1 AND octet_length(payload) > 0) AS resends,
    max(copies) AS most_copies
FROM ranked
GROUP BY subscription, publish_day
