-- uses: deliveries, parsed, fields, timed, judged
SELECT delivery_id, error_code IS NULL AS is_valid, error_code, error_type FROM judged
