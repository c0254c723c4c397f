-- uses: payments=clean_transactions
SELECT
    regexp_replace(lower(tx_id), 'urn:|uuid:|[{}-]', '', 'g') AS canonical_tx_id,
    count(*) AS messages,
    count(DISTINCT tx_id) AS spellings,
    first(message_id ORDER BY publish_time, message_id) AS first_message_id,
    count(DISTINCT (card_id, amount, currency, merchant_id, lat, lon, event_timestamp)) > 1
        AS conflicting,
    sum(amount) - first(amount ORDER BY publish_time, message_id) AS excess_amount
FROM payments
GROUP BY canonical_tx_id
HAVING count(*) > 1
