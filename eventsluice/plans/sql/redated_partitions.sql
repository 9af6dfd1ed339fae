WITH dated AS (
    SELECT date AS filed, CAST(timezone('UTC', event_timestamp) AS DATE) AS due, event_timestamp
    FROM stored_registrations
),
at_start AS (
    SELECT filed AS date, count(*) AS held, count(*) FILTER (filed <> due) AS moved FROM dated GROUP BY filed
),
at_end AS (
    SELECT
        due AS date,
        count(*) AS held,
        count(*) FILTER (filed <> due) AS moved,
        min(event_timestamp) AS first_event,
        max(event_timestamp) AS last_event
    FROM dated
    GROUP BY due
)
SELECT
    date,
    coalesce(at_start.held, 0) AS rows_before,
    coalesce(at_start.moved, 0) AS moved_out,
    coalesce(at_end.moved, 0) AS moved_in,
    coalesce(at_end.held, 0) AS rows_after,
    first_event,
    last_event
FROM at_start FULL JOIN at_end USING (date)
