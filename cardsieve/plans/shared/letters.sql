-- Parsed dead-letter lines with their three strings.
SELECT
    * EXCLUDE (text, status, document),
    if(json_type(document, 'error_type') = 'VARCHAR', (document ->> 'error_type'), NULL)
        AS stored_type,
    if(json_type(document, 'error_message') = 'VARCHAR', (document ->> 'error_message'), NULL)
        AS message,
    if(json_type(document, 'original_payload') = 'VARCHAR', (document ->> 'original_payload'), NULL)
        AS payload
FROM parsed
WHERE line_id IS NOT NULL
