-- Deliveries with the publish time that a relay claims for them.
SELECT *, attributes['publish_time'] AS time_text FROM deliveries
