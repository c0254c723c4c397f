-- uses: deliveries, parsed, fields, timed, judged
SELECT delivery_id, unnest(codes) AS error_code, generate_subscripts(codes, 1)::INT AS position
FROM judged
WHERE status = 'ok'
