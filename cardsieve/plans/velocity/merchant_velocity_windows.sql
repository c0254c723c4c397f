-- uses: payments=clean_transactions, scored, publish_windows
SELECT
    merchant_id,
    window_start,
    sum(uses)::BIGINT AS tx_count,
    count(*) AS cards,
    first(card_id ORDER BY uses DESC, card_id) AS busiest_card,
    max(uses) AS busiest_card_count,
    sum(amount) AS total_amount
FROM (
    SELECT merchant_id, window_start, card_id, count(*) AS uses, sum(amount) AS amount
    FROM publish_windows
    GROUP BY ALL
)
GROUP BY merchant_id, window_start
HAVING tx_count > 5 AND cards >= 2
