-- uses: payments=clean_transactions, scored, windowed=event_windows, counted=fullest_windows
-- uses: summaries
SELECT * FROM summaries
