-- uses: payments=clean_transactions, boxed
SELECT message_id, box_id, new_zone AS risk_zone, new_base AS base_score, new_score AS risk_score
FROM boxed
