-- uses: payments=clean_transactions, scored, publish_windows, event_windows
SELECT *, if(publish_peak > 5, 'publish', 'event') AS seen_on
FROM (
    SELECT message_id, card_id, max(window_tx_count) AS publish_peak
    FROM publish_windows
    GROUP BY ALL
)
JOIN (SELECT message_id, max(window_tx_count) AS event_peak FROM event_windows GROUP BY ALL)
    USING (message_id)
WHERE (publish_peak > 5) <> (event_peak > 5)
