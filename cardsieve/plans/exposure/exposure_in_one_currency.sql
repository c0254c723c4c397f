-- uses: payments=clean_transactions, scored
WITH rates AS (
    SELECT
        currency,
        make_timestamp(epoch_us(valid_from)) AS valid_from,
        arg_max(cad_rate, rate_id) AS cad_rate
    FROM fx_rates
    WHERE cad_rate IS NOT NULL
    GROUP BY ALL
), converted AS (
    SELECT
        event_date,
        is_flagged,
        amount::DECIMAL(24, 9) * if(scored.currency = 'CAD', 1, cad_rate)::DECIMAL(12, 6) AS cad
    FROM scored
    ASOF LEFT JOIN rates ON scored.currency = rates.currency AND event_timestamp >= valid_from
)
SELECT
    event_date,
    count(*) AS transactions,
    count(*) - count(cad) AS unconverted,
    round(coalesce(sum(cad), 0), 2)::DECIMAL(38, 2) AS amount_cad,
    round(coalesce(sum(cad) FILTER (is_flagged), 0), 2)::DECIMAL(38, 2) AS flagged_amount_cad
FROM converted
GROUP BY event_date
