-- uses: deliveries
SELECT delivery_id, message_id, data, publish_time, received_at FROM deliveries WHERE is_first
