WITH deliveries AS (
    FROM sale_messages UNION ALL FROM registration_messages UNION ALL FROM other_messages
)
SELECT
    subscription,
    message_id,
    publish_time,
    CAST(timezone('UTC', publish_time) AS DATE) AS publish_day,
    octet_length(payload) AS payload_bytes,
    sha256(payload) AS payload_sha256
FROM deliveries
