-- uses: payments=clean_transactions, scored, publish_windows
SELECT card_id, message_id, publish_time, window_tx_count, window_start, window_end
FROM publish_windows
