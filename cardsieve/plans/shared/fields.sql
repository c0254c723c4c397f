-- Parsed deliveries with the payload's fields, each null unless it has the right JSON type.
SELECT
    *,
    if(json_type(document, 'tx_id') = 'VARCHAR', (document ->> 'tx_id'), NULL) AS tx_id,
    if(json_type(document, 'card_id') = 'VARCHAR', (document ->> 'card_id'), NULL) AS card_id,
    if(json_type(document, 'currency') = 'VARCHAR', (document ->> 'currency'), NULL) AS currency,
    if(json_type(document, 'merchant_id') = 'VARCHAR', (document ->> 'merchant_id'), NULL)
        AS merchant_id,
    try_cast(json_extract(document, 'amount')::VARCHAR AS DOUBLE) AS rough_amount,
    try_cast(json_extract(document, 'amount')::VARCHAR AS DECIMAL(18, 9)) AS amount,
    try_cast(json_extract(document, 'lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast(json_extract(document, 'lon')::VARCHAR AS DOUBLE) AS lon,
    if(json_type(document, 'timestamp') = 'VARCHAR', (document ->> 'timestamp'), NULL) AS time_text
FROM parsed
