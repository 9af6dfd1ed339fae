WITH deliveries AS (
    FROM sale_messages UNION ALL FROM registration_messages UNION ALL FROM other_messages
),
producers AS (
    SELECT
        subscription,
        producer,
        count(*) AS deliveries,
        max(publish_time) AS last_published,
        last(message_id ORDER BY publish_time, message_id) AS last_message_id
    FROM deliveries
    GROUP BY subscription, producer
),
lags AS (
    SELECT *, max(epoch_us(last_published)) OVER (PARTITION BY subscription) - epoch_us(last_published) AS behind_micros
    FROM producers
)
SELECT *, behind_micros > 86400000000 AS stale FROM lags
