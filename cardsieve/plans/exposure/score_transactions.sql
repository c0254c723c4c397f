-- uses: payments=clean_transactions, scored
SELECT message_id, tx_id, card_id, risk_zone, base_score, amount_bonus, risk_score, is_flagged
FROM scored
