-- snapshot_catch_up_from_full_sources: reference statement over the raw tables, for DuckDB.
WITH snp_orders_marked AS (
    SELECT *, NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w
           OR status IS DISTINCT FROM lag(status) OVER w OR shipped_at IS DISTINCT FROM lag(shipped_at) OVER w OR delivered_at IS DISTINCT FROM lag(delivered_at) OVER w OR returned_at IS DISTINCT FROM lag(returned_at) OVER w) AS opens
    FROM order_extracts WHERE extracted_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)),
snp_orders_open AS (
    SELECT * FROM snp_orders_marked WHERE opens OR is_deleted
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1 AND opens),
snp_orders_source AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, order_id ASC NULLS LAST, user_id ASC NULLS LAST, status ASC NULLS LAST, num_of_item ASC NULLS LAST, created_at ASC NULLS LAST, shipped_at ASC NULLS LAST, delivered_at ASC NULLS LAST, returned_at ASC NULLS LAST) = 1),
snp_products_marked AS (
    SELECT *, NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w
           OR name IS DISTINCT FROM lag(name) OVER w OR category IS DISTINCT FROM lag(category) OVER w OR cost IS DISTINCT FROM lag(cost) OVER w OR retail_price IS DISTINCT FROM lag(retail_price) OVER w) AS opens
    FROM product_extracts WHERE extracted_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
snp_products_open AS (
    SELECT * FROM snp_products_marked WHERE opens OR is_deleted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1 AND opens),
snp_products_source AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY id ASC NULLS LAST, name ASC NULLS LAST, brand ASC NULLS LAST, category ASC NULLS LAST, department ASC NULLS LAST, sku ASC NULLS LAST, cost ASC NULLS LAST, retail_price ASC NULLS LAST) = 1),
snp_users_marked AS (
    SELECT *, NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w
           OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR country IS DISTINCT FROM lag(country) OVER w) AS opens
    FROM user_extracts WHERE extracted_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
snp_users_open AS (
    SELECT * FROM snp_users_marked WHERE opens OR is_deleted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1 AND opens),
snp_users_source AS (
    SELECT * FROM shop_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, id ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, traffic_source ASC NULLS LAST, created_at ASC NULLS LAST) = 1)
SELECT 'snp_orders', coalesce(o.order_id, s.order_id),
       CASE WHEN o.order_id IS NULL THEN 'new' WHEN s.order_id IS NULL THEN 'missing' ELSE 'changed' END, o.extracted_at
FROM snp_orders_open o FULL JOIN snp_orders_source s ON o.order_id = s.order_id
WHERE o.order_id IS NULL OR s.order_id IS NULL OR o.status IS DISTINCT FROM s.status OR o.shipped_at IS DISTINCT FROM s.shipped_at OR o.delivered_at IS DISTINCT FROM s.delivered_at OR o.returned_at IS DISTINCT FROM s.returned_at
UNION ALL
SELECT 'snp_products', coalesce(o.id, s.id),
       CASE WHEN o.id IS NULL THEN 'new' WHEN s.id IS NULL THEN 'missing' ELSE 'changed' END, o.extracted_at
FROM snp_products_open o FULL JOIN snp_products_source s ON o.id = s.id
WHERE o.id IS NULL OR s.id IS NULL OR o.name IS DISTINCT FROM s.name OR o.category IS DISTINCT FROM s.category OR o.cost IS DISTINCT FROM s.cost OR o.retail_price IS DISTINCT FROM s.retail_price
UNION ALL
SELECT 'snp_users', coalesce(o.id, s.id),
       CASE WHEN o.id IS NULL THEN 'new' WHEN s.id IS NULL THEN 'missing' ELSE 'changed' END, o.extracted_at
FROM snp_users_open o FULL JOIN snp_users_source s ON o.id = s.id
WHERE o.id IS NULL OR s.id IS NULL OR o.city IS DISTINCT FROM s.city OR o.state IS DISTINCT FROM s.state OR o.country IS DISTINCT FROM s.country
