-- A document's word is hit if it lies in ten consecutive words of a benchmark item, or in a whole shorter item.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, CAST(item_id AS varchar) AS item_id, text FROM benchmark
    )
),
places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT text_id, is_item, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
windows AS (
    SELECT DISTINCT item_id, ahead AS phrase FROM places WHERE is_item AND (place = 1 OR len(ahead) = 10)
),
phrases AS (
    SELECT text_id, place, ahead[1:width] AS phrase
    FROM places JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
),
hits AS (
    SELECT text_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT *, unnest(range(place, place + len(phrase))) AS hit FROM phrases JOIN windows USING (phrase))
    GROUP BY text_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.text_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.text_id = hits.text_id
WHERE NOT is_item
