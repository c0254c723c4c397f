-- Scored payments with the analysts' verdict: true, false or null.
SELECT *
FROM scored
LEFT JOIN (
    SELECT tx_id, bool_or(is_fraud) AS is_fraud FROM fraud_reviews GROUP BY tx_id
) USING (tx_id)
