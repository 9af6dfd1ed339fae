WITH deliveries AS (
    FROM sale_messages UNION ALL FROM registration_messages UNION ALL FROM other_messages
),
entries AS (
    SELECT 'schema_catalogue' AS catalogue, * FROM schema_catalogue
    UNION ALL
    SELECT 'catalogue_refresh', * FROM catalogue_refresh
),
listed AS (
    SELECT
        catalogue,
        schema_key,
        nullif(regexp_extract(schema_key, '(?s)^.*_'), '') || 'subscription' AS source,
        [coalesce(field.name, '') FOR field IN field_list] AS names,
        [coalesce(field.type, '') FOR field IN field_list] AS types,
        [field.name || ':' || field.type FOR field IN field_list] AS declared
    FROM entries
)
SELECT
    catalogue,
    schema_key,
    CASE
        WHEN coalesce(len(names), 0) = 0 THEN 'empty_schema'
        WHEN NOT list_bool_and([regexp_full_match(name, '[A-Za-z_][A-Za-z0-9_]*') FOR name IN names]) THEN 'bad_name'
        WHEN list_unique([lower(name) FOR name IN names]) < len(names) THEN 'repeated_name'
        WHEN NOT list_has_all(['STRING', 'INTEGER', 'FLOAT', 'BOOLEAN', 'DATE', 'TIMESTAMP'], types) THEN 'unknown_type'
        WHEN NOT list_has_all(
            declared, ['event_timestamp:TIMESTAMP', 'event_name:STRING', 'event_version:INTEGER', 'date:DATE']
        ) THEN 'bad_envelope'
    END AS problem,
    source,
    CASE WHEN problem IS NULL THEN array_to_string(declared, ',') END AS schema_text,
    (SELECT count(*) FROM deliveries WHERE subscription = source) AS deliveries
FROM listed
