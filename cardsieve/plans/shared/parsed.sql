-- Deliveries with their `status`, and their text as `document` if it is a strict JSON object.
WITH lenient AS (
    SELECT DISTINCT text
    FROM deliveries
    WHERE json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]|(?i:nan|inf)'
    )
), strict_texts AS (
    SELECT text, json_type(text) AS kind
    FROM lenient
    WHERE NOT EXISTS (SELECT 1 FROM json_tree(text) GROUP BY parent, key HAVING count(*) > 1)
)
SELECT
    deliveries.*,
    CASE
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN kind IS NULL THEN 'bad_json'
        WHEN kind <> 'OBJECT' THEN 'not_object'
        ELSE 'ok'
    END AS status,
    if(kind = 'OBJECT', text, NULL) AS document
FROM deliveries
LEFT JOIN strict_texts USING (text)
