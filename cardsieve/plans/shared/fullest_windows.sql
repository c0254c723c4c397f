-- Each payment once, in the fullest of its windows.
SELECT *
FROM windowed
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY window_tx_count DESC) = 1
