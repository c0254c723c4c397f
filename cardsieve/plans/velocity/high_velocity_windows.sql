-- uses: payments=clean_transactions, scored, publish_windows
SELECT card_id, window_start, window_end, count(*) AS tx_count, sum(amount) AS total_amount
FROM publish_windows
WHERE window_tx_count > 5
GROUP BY ALL
