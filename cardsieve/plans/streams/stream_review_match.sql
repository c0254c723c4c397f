-- uses: payments=clean_transactions, scored
SELECT message_id, review_id, scored.tx_id, card_id, publish_time, is_fraud, reviewed_at
FROM scored
LEFT JOIN (
    SELECT * REPLACE (make_timestamp(epoch_us(reviewed_at)) AS reviewed_at) FROM fraud_reviews
) AS reviews
    ON scored.tx_id = reviews.tx_id
    AND reviewed_at BETWEEN publish_time AND publish_time + INTERVAL 7 DAY
WHERE is_flagged
