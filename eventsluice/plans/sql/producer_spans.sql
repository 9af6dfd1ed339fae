WITH deliveries AS (
    FROM sale_messages UNION ALL FROM registration_messages UNION ALL FROM other_messages
),
pauses AS (
    SELECT
        producer,
        publish_time,
        epoch_us(publish_time) - lag(epoch_us(publish_time)) OVER (PARTITION BY producer ORDER BY publish_time) AS pause
    FROM deliveries
    WHERE producer IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY producer ORDER BY publish_time) AS span
    FROM pauses
)
SELECT
    producer,
    min(publish_time) AS span_start,
    max(publish_time) AS span_end,
    count(*) AS deliveries,
    max(pause) FILTER (pause > 3600000000) AS gap_micros
FROM numbered
GROUP BY producer, span
