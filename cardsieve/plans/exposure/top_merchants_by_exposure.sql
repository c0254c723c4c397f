-- uses: payments=clean_transactions, scored
SELECT
    event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY flagged_amount DESC, merchant_id)::INT
        AS place,
    merchant_id, flagged_amount, flagged, cards,
    flagged_amount::DOUBLE / nullif(sum(flagged_amount) OVER (PARTITION BY event_date), 0)::DOUBLE
        AS share_of_day
FROM (
    SELECT
        event_date, merchant_id,
        sum(amount) AS flagged_amount, count(*) AS flagged, count(DISTINCT card_id) AS cards
    FROM scored
    WHERE is_flagged
    GROUP BY ALL
)
QUALIFY place <= 10
