-- The first delivery of each message, if it is valid.
SELECT * FROM judged WHERE is_first AND error_code IS NULL
