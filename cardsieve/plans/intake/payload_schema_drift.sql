-- uses: deliveries, parsed
WITH payloads AS (
    SELECT
        document,
        publish_time::DATE AS publish_date,
        count(*) OVER (PARTITION BY publish_time::DATE) AS total
    FROM parsed
    WHERE status = 'ok'
), counts AS (
    SELECT
        publish_date,
        member.key AS field,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type,
        count(*) AS deliveries,
        count(*) / max(total) AS share
    FROM payloads, json_each(document) AS member
    GROUP BY ALL
)
SELECT
    *,
    field IN ('tx_id', 'card_id', 'amount', 'currency', 'merchant_id', 'lat', 'lon', 'timestamp')
        AS is_known,
    min(publish_date) OVER (PARTITION BY field, json_type) AS first_seen
FROM counts
