-- snapshot_all_sources: reference statement over the raw tables, for DuckDB.
WITH snp_orders AS (
WITH marked AS (
    SELECT order_id, user_id, status, num_of_item, created_at, shipped_at, delivered_at, returned_at, extracted_at, is_deleted,
           NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w OR status IS DISTINCT FROM lag(status) OVER w OR shipped_at IS DISTINCT FROM lag(shipped_at) OVER w OR delivered_at IS DISTINCT FROM lag(delivered_at) OVER w OR returned_at IS DISTINCT FROM lag(returned_at) OVER w) AS opens
    FROM order_extracts WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)),
events AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS next_event
    FROM marked WHERE opens OR is_deleted)
SELECT order_id, user_id, status, num_of_item, created_at, shipped_at, delivered_at, returned_at, sha256(order_id::VARCHAR || '|' || epoch_us(extracted_at)::VARCHAR) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, next_event AS valid_to
FROM events WHERE opens),
snp_products AS (
WITH marked AS (
    SELECT id, name, brand, category, department, sku, cost, retail_price, extracted_at, is_deleted,
           NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w OR name IS DISTINCT FROM lag(name) OVER w OR category IS DISTINCT FROM lag(category) OVER w OR cost IS DISTINCT FROM lag(cost) OVER w OR retail_price IS DISTINCT FROM lag(retail_price) OVER w) AS opens
    FROM product_extracts WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
events AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS next_event
    FROM marked WHERE opens OR is_deleted)
SELECT id, name, brand, category, department, sku, cost, retail_price, sha256(id::VARCHAR || '|' || epoch_us(extracted_at)::VARCHAR) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, next_event AS valid_to
FROM events WHERE opens),
snp_users AS (
WITH marked AS (
    SELECT id, age, gender, city, state, country, traffic_source, created_at, extracted_at, is_deleted,
           NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR country IS DISTINCT FROM lag(country) OVER w) AS opens
    FROM user_extracts WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
events AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS next_event
    FROM marked WHERE opens OR is_deleted)
SELECT id, age, gender, city, state, country, traffic_source, created_at, sha256(id::VARCHAR || '|' || epoch_us(extracted_at)::VARCHAR) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, next_event AS valid_to
FROM events WHERE opens),
versions AS (
SELECT 'snp_orders' AS snapshot, valid_from, valid_to FROM snp_orders
    UNION ALL SELECT 'snp_products' AS snapshot, valid_from, valid_to FROM snp_products
    UNION ALL SELECT 'snp_users' AS snapshot, valid_from, valid_to FROM snp_users),
runs AS (
SELECT DISTINCT 'snp_orders' AS snapshot, extracted_at AS run_at FROM order_extracts
    UNION ALL SELECT DISTINCT 'snp_products' AS snapshot, extracted_at AS run_at FROM product_extracts
    UNION ALL SELECT DISTINCT 'snp_users' AS snapshot, extracted_at AS run_at FROM user_extracts)
SELECT r.snapshot, r.run_at,
       count(*) FILTER (v.valid_from = r.run_at), count(*) FILTER (v.valid_to = r.run_at),
       count(*) FILTER (v.valid_from <= r.run_at AND (v.valid_to IS NULL OR v.valid_to > r.run_at))
FROM runs r LEFT JOIN versions v USING (snapshot) GROUP BY r.snapshot, r.run_at
