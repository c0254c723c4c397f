-- uses: payments=clean_transactions, scored, publish_windows
-- uses: double_charges, card_testing_probes, amount_spikes, impossible_travel
WITH findings AS (
    SELECT message_id, list(signal) AS found
    FROM (
        SELECT message_id, 'double_charge' AS signal FROM double_charges
        UNION SELECT message_id, 'probe' FROM card_testing_probes
        UNION SELECT message_id, 'spike' FROM amount_spikes
        UNION SELECT message_id, 'travel' FROM impossible_travel
        UNION SELECT message_id, 'velocity' FROM publish_windows WHERE window_tx_count > 5
        UNION SELECT message_id, 'zone' FROM scored WHERE is_flagged
    )
    GROUP BY message_id
),
cases AS (
    SELECT
        publish_time::DATE AS case_date,
        card_id,
        list_sort(list_distinct(flatten(list(found)))) AS signals,
        count(*) AS transactions,
        sum(amount) AS amount_at_risk,
        max(risk_score) AS max_risk_score
    FROM scored JOIN findings USING (message_id)
    GROUP BY ALL
)
SELECT
    case_date,
    card_id,
    row_number() OVER (
        PARTITION BY case_date ORDER BY len(signals) DESC, amount_at_risk DESC, card_id
    ) AS place,
    signals, transactions, amount_at_risk, max_risk_score
FROM cases
