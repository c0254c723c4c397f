-- uses: payments=clean_transactions
SELECT
    message_id,
    card_id,
    count(*) OVER five_minutes AS count_5m,
    count(*) OVER one_hour AS count_1h,
    count(*) OVER one_day AS count_24h,
    sum(amount) OVER five_minutes AS amount_5m,
    sum(amount) OVER one_hour AS amount_1h,
    sum(amount) OVER one_day AS amount_24h
FROM payments
WINDOW
    five_minutes AS (
        PARTITION BY card_id ORDER BY epoch_us(publish_time) RANGE 299999999 PRECEDING
    ),
    one_hour AS (PARTITION BY card_id ORDER BY epoch_us(publish_time) RANGE 3599999999 PRECEDING),
    one_day AS (PARTITION BY card_id ORDER BY epoch_us(publish_time) RANGE 86399999999 PRECEDING)
