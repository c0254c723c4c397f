-- Each delivery twice: with its payload's fields, and as an audit row with a relay's publish time.
SELECT *, false AS is_audit_row FROM payload_fields
UNION ALL BY NAME
SELECT * EXCLUDE (is_first), attributes['publish_time'] AS time_text, true AS is_audit_row
FROM deliveries
