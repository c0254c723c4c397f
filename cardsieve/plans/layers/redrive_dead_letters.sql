-- uses: deliveries=lines_and_payloads, parsed, letters, stored_fields=fields
-- uses: fields=repaired_fields, timed, judged
SELECT
    line_id,
    outcome,
    if(outcome = 'rejected', code, NULL) AS error_code,
    if(outcome = 'recovered', tx_id, NULL) AS tx_id,
    if(outcome = 'recovered', card_id, NULL) AS card_id,
    if(outcome = 'recovered', currency, NULL) AS currency
FROM (
    SELECT
        *,
        CASE
            WHEN NOT is_readable THEN 'unreadable'
            WHEN code IS NOT NULL THEN 'rejected'
            WHEN line_id = min(line_id) OVER (PARTITION BY payload, code, is_readable)
                THEN 'recovered'
            ELSE 'duplicate'
        END AS outcome
    FROM (
        SELECT
            letters.line_id, payload, tx_id, card_id, currency,
            stored_type IS NOT NULL AND payload IS NOT NULL AS is_readable,
            if(stored_type = 'UnicodeDecodeError', 'bad_utf8', error_code) AS code
        FROM letters
        LEFT JOIN judged ON payload = text
    )
)
