-- uses: deliveries, parsed, fields, timed, judged, payments=accepted_messages, scored
-- uses: windowed=publish_windows, counted=fullest_windows, summaries
SELECT * FROM summaries
