-- uses: payments=clean_transactions, scored
SELECT
    card_id,
    count(*) OVER card AS transactions,
    count(*) FILTER (is_flagged) OVER card AS flagged,
    sum(amount) OVER card AS total_amount,
    max(risk_score) OVER card AS max_risk_score,
    message_id AS last_message_id,
    event_timestamp AS last_event,
    lat AS last_lat,
    lon AS last_lon,
    risk_zone AS last_risk_zone
FROM scored
WINDOW card AS (PARTITION BY card_id)
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY event_timestamp DESC, message_id DESC) = 1
