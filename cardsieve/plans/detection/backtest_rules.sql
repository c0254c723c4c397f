-- uses: payments=clean_transactions, scored, labelled, windowed=publish_windows, fullest_windows
SELECT
    rule,
    count(*) FILTER (flags AND is_fraud) AS true_positives,
    count(*) FILTER (flags AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT flags AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT flags AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall,
    coalesce(sum(amount) FILTER (flags AND is_fraud), 0) AS fraud_amount_caught
FROM (
    SELECT
        is_fraud,
        amount,
        unnest(['zone', 'score', 'velocity', 'any']) AS rule,
        unnest([is_flagged, risk_score >= 70, bursts, is_flagged OR risk_score >= 70 OR bursts])
            AS flags
    FROM labelled
    JOIN (SELECT message_id, window_tx_count > 5 AS bursts FROM fullest_windows) USING (message_id)
)
GROUP BY rule
