-- The stored dead-letter lines as texts to parse.
SELECT line_id, make_timestamp(epoch_us(batch_start)) AS batch_start, line AS text
FROM dead_letter_lines
