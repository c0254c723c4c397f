-- Staged rows with the names of their offending columns.
WITH shapes AS (
    SELECT
        *,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z' AS time_shape,
        '-?\d+(\.\d+)?([eE][+-]?\d+)?' AS double_shape
    FROM staged_rows
), fits AS (
    SELECT
        row_id,
        regexp_full_match(amount, '-?\d{1,9}(\.\d{1,9})?') AS amount,
        card_id IS NOT NULL AS card_id,
        currency IS NOT NULL AS currency,
        merchant_id IS NOT NULL AS merchant_id,
        risk_zone IS NOT NULL AS risk_zone,
        tx_id IS NOT NULL AS tx_id,
        regexp_full_match(lat, double_shape) AND isfinite(try_cast(lat AS DOUBLE)) AS lat,
        regexp_full_match(lon, double_shape) AND isfinite(try_cast(lon AS DOUBLE)) AS lon,
        regexp_full_match(risk_score, '-?\d{1,18}') AS risk_score,
        regexp_full_match(coalesce(window_tx_count, '0'), '-?\d{1,18}') AS window_tx_count,
        regexp_full_match(event_timestamp, time_shape)
        AND year(try_cast(event_timestamp AS TIMESTAMP)) > 0 AS event_timestamp,
        regexp_full_match(ingestion_timestamp, time_shape)
        AND year(try_cast(ingestion_timestamp AS TIMESTAMP)) > 0 AS ingestion_timestamp,
        regexp_full_match(window_start, time_shape)
        AND year(try_cast(window_start AS TIMESTAMP)) > 0 AS window_start
    FROM shapes
)
SELECT *
FROM staged_rows
JOIN (
    SELECT row_id, coalesce(list(name ORDER BY name) FILTER (fit IS NOT TRUE), []) AS bad_columns
    FROM fits UNPIVOT INCLUDE NULLS (fit FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    GROUP BY row_id
) USING (row_id)
