-- A byte goes if a 100-byte string that covers it also starts earlier. Ids must be unique.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '.{1,200}') AS chunks FROM documents
),
-- Each chunk of 100 bytes, as hex digits, and with the next one: all strings that start in it lie there.
chunks AS (
    SELECT *, concat(chunk, lead(chunk) OVER (PARTITION BY doc_id ORDER BY number)) AS reach
    FROM (SELECT doc_id, unnest(chunks) AS chunk, generate_subscripts(chunks, 1) AS number FROM texts)
),
strings AS (
    SELECT doc_id, 100 * number + shift AS place, substring(reach, 2 * shift + 1, 200) AS string
    FROM (SELECT doc_id, number, reach, unnest(range(strlen(chunk) // 2)) AS shift FROM chunks)
),
repeats AS (
    SELECT doc_id, place, left(string, 2) AS byte,
        strlen(string) = 200 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeated
    FROM strings
),
covered AS (
    SELECT *, count_if(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) > 0 AS removed
    FROM repeats
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT
    texts.doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs ON texts.doc_id IS NOT DISTINCT FROM runs.doc_id
GROUP BY texts.doc_id
