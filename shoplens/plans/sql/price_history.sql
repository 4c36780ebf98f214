-- price_history: reference statement over the raw tables, for DuckDB.
WITH marked AS (
    SELECT id, name, brand, category, department, sku, cost, retail_price, extracted_at, is_deleted,
           NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w OR name IS DISTINCT FROM lag(name) OVER w OR category IS DISTINCT FROM lag(category) OVER w OR cost IS DISTINCT FROM lag(cost) OVER w OR retail_price IS DISTINCT FROM lag(retail_price) OVER w) AS opens
    FROM product_extracts WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
events AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS next_event
    FROM marked WHERE opens OR is_deleted),
snp AS (
SELECT id, name, brand, category, department, sku, cost, retail_price, sha256(id::VARCHAR || '|' || epoch_us(extracted_at)::VARCHAR) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, next_event AS valid_to
FROM events WHERE opens),
chosen AS (SELECT id FROM snp GROUP BY id ORDER BY COUNT(*) DESC, id LIMIT 1)
SELECT id, name, cost, retail_price, valid_from, valid_to FROM snp WHERE id = (SELECT id FROM chosen)
ORDER BY valid_from
