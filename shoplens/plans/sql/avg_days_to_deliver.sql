-- avg_days_to_deliver: reference statement over the raw tables, for DuckDB.
WITH marked AS (
    SELECT order_id, user_id, status, num_of_item, created_at, shipped_at, delivered_at, returned_at, extracted_at, is_deleted,
           NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w OR status IS DISTINCT FROM lag(status) OVER w OR shipped_at IS DISTINCT FROM lag(shipped_at) OVER w OR delivered_at IS DISTINCT FROM lag(delivered_at) OVER w OR returned_at IS DISTINCT FROM lag(returned_at) OVER w) AS opens
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)),
events AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS next_event
    FROM marked WHERE opens OR is_deleted),
snp AS (
SELECT order_id, user_id, status, num_of_item, created_at, shipped_at, delivered_at, returned_at, sha256(order_id::VARCHAR || '|' || epoch_us(extracted_at)::VARCHAR) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, next_event AS valid_to
FROM events WHERE opens)
SELECT CAST(avg(CAST(trunc((epoch_us(delivered_at) - epoch_us(created_at)) / 86400000000.0) AS BIGINT)) AS DOUBLE) AS avg_days_to_deliver
FROM snp WHERE valid_to IS NULL AND delivered_at IS NOT NULL AND created_at IS NOT NULL
