-- Deliveries with the `codes` of all field checks that they fail, and their first error.
SELECT
    *,
    list_filter([
        CASE
            WHEN tx_id IS NULL THEN 'tx_id_type'
            WHEN NOT regexp_full_match(
                replace(trim(replace(replace(tx_id, 'urn:', ''), 'uuid:', ''), '{}'), '-', ''),
                '[0-9a-fA-F]{32}'
            ) THEN 'tx_id_format'
        END,
        CASE
            WHEN json_type(document, 'card_id') <> 'VARCHAR' THEN 'card_id_type'
            WHEN NOT regexp_full_match(coalesce(card_id, ''), 'CARD-[A-Z0-9]{8}')
                THEN 'card_id_format'
        END,
        CASE
            WHEN rough_amount IS NULL THEN 'amount_type'
            WHEN rough_amount <= 0 OR rough_amount >= 1000000 THEN 'amount_range'
        END,
        CASE
            WHEN regexp_full_match(coalesce(merchant_id, ''), '[\t-\r\x{85}\pZ]*')
                THEN 'merchant_blank'
        END,
        CASE
            WHEN json_type(document, 'currency') IN ('ARRAY', 'OBJECT') THEN 'currency_type'
            WHEN coalesce(currency, '') NOT IN ('CAD', 'USD', 'EUR', 'GBP') THEN 'currency_value'
        END,
        CASE WHEN lat IS NULL THEN 'lat_type' END,
        CASE WHEN lon IS NULL THEN 'lon_type' END,
        CASE WHEN abs(lat) > 90 THEN 'lat_range' END,
        CASE WHEN abs(lon) > 180 THEN 'lon_range' END,
        CASE
            WHEN json_type(document, 'timestamp') IS NULL THEN 'timestamp_missing'
            WHEN time_text IS NULL THEN 'timestamp_type'
            WHEN event_timestamp IS NULL THEN 'timestamp_format'
        END
    ], lambda code: code IS NOT NULL) AS codes,
    if(status = 'ok', codes[1], status) AS error_code,
    CASE
        WHEN error_code = 'bad_utf8' THEN 'UnicodeDecodeError'
        WHEN error_code = 'bad_json' THEN 'JSONDecodeError'
        WHEN error_code IN ('not_object', 'timestamp_type') THEN 'AttributeError'
        WHEN error_code IN ('tx_id_format', 'timestamp_format') THEN 'ValueError'
        WHEN error_code IN ('card_id_type', 'currency_type') THEN 'TypeError'
        WHEN error_code = 'timestamp_missing' THEN 'KeyError'
        WHEN error_code IS NOT NULL THEN 'AssertionError'
    END AS error_type
FROM timed
