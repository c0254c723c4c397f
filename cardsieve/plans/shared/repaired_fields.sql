-- The fields of stored payloads, with card and currency tidied.
SELECT * REPLACE (
    translate(trim(card_id, ' '), small, upper(small)) AS card_id,
    translate(trim(currency, ' '), small, upper(small)) AS currency
)
FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS small FROM stored_fields WHERE line_id IS NULL)
