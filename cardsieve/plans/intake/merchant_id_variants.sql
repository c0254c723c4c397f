-- uses: payments=clean_transactions
SELECT
    merchant_id,
    first(merchant_id) OVER (PARTITION BY folded ORDER BY transactions DESC, merchant_id)
        AS usual_id,
    transactions,
    transactions / sum(transactions) OVER (PARTITION BY folded) AS share_of_merchant
FROM (
    SELECT
        merchant_id,
        translate(
            trim(merchant_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS folded,
        count(*) AS transactions
    FROM payments
    GROUP BY merchant_id
)
QUALIFY merchant_id <> usual_id
