-- Each delivery's text, with U+FFFD for every maximal invalid sequence of bytes.
SELECT delivery_id, text AS readable_text FROM deliveries WHERE text IS NOT NULL
UNION ALL
SELECT delivery_id, string_agg(letter, '' ORDER BY place)
FROM (
    SELECT delivery_id, place, coalesce(try(decode(unhex(sequence))), chr(65533)) AS letter
    FROM (SELECT * FROM deliveries WHERE text IS NULL), unnest(regexp_extract_all(
        hex(data),
        '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].){0,2}|..'
    )) WITH ORDINALITY AS sequences (sequence, place)
)
GROUP BY delivery_id
