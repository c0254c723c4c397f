-- uses: payments=clean_transactions, scored, labelled
WITH RECURSIVE passes AS (
    SELECT DISTINCT
        0 AS pass,
        card_id,
        merchant_id,
        max(if(is_fraud, 1, 0)) OVER (PARTITION BY card_id)::DOUBLE AS mark,
        0::DOUBLE AS merchant_risk,
        mark AS card_risk
    FROM labelled
    UNION ALL
    SELECT *, 0.15 * mark + 0.85 * avg(merchant_risk) OVER (PARTITION BY card_id)
    FROM (
        SELECT
            pass + 1, card_id, merchant_id, mark,
            avg(card_risk) OVER (PARTITION BY merchant_id) AS merchant_risk
        FROM passes
        WHERE pass < 10
    )
)
SELECT 'card' AS kind, card_id AS node_id, count(*) AS neighbours, max(card_risk) AS risk
FROM passes WHERE pass = 10 GROUP BY card_id
UNION ALL
SELECT 'merchant', merchant_id, count(*), max(merchant_risk)
FROM passes WHERE pass = 10 GROUP BY merchant_id
