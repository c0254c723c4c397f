-- The stored dead-letter lines and, without a line id, the payloads in them, as texts to parse.
SELECT line_id, line AS text FROM dead_letter_lines
UNION
SELECT NULL, try(line ->> 'original_payload') FROM dead_letter_lines
