-- uses: deliveries, parsed
SELECT
    delivery_id,
    status,
    octet_length(data) AS payload_bytes,
    len(json_keys(document)) AS key_count
FROM parsed
