-- The stored Silver rows, with their times in UTC and their event date.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
        make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp,
        make_timestamp(epoch_us(window_start)) AS window_start
    ),
    make_timestamp(epoch_us(event_timestamp))::DATE AS event_date
FROM silver_rows
