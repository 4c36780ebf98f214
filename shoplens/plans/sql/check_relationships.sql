-- check_relationships: reference statement over the raw tables, for DuckDB.
WITH stg_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY order_created_at DESC, user_id ASC NULLS LAST, order_status ASC NULLS LAST,
                     item_count ASC NULLS LAST, shipped_at ASC NULLS LAST, delivered_at ASC NULLS LAST,
                     returned_at ASC NULLS LAST) AS rn
        FROM (
            SELECT order_id, user_id, array_to_string(list_transform(regexp_extract_all(regexp_replace(status, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS order_status, num_of_item AS item_count,
                   created_at AS order_created_at, shipped_at, delivered_at, returned_at,
                   TIMESTAMPTZ '2025-01-01 00:00:00+00' AS warehouse_created_at
            FROM shop_orders))
    WHERE rn = 1),
stg_order_items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_item_id
            ORDER BY item_created_at DESC, order_id ASC NULLS LAST, user_id ASC NULLS LAST,
                     product_id ASC NULLS LAST, item_status ASC NULLS LAST, sale_price ASC NULLS LAST,
                     shipped_at ASC NULLS LAST, delivered_at ASC NULLS LAST, returned_at ASC NULLS LAST) AS rn
        FROM (
            SELECT id AS order_item_id, order_id, user_id, product_id, array_to_string(list_transform(regexp_extract_all(regexp_replace(status, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS item_status,
                   CAST(round(CAST(sale_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS sale_price, created_at AS item_created_at,
                   shipped_at, delivered_at, returned_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS warehouse_created_at
            FROM order_items))
    WHERE rn = 1),
stg_users AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY user_created_at DESC, age ASC NULLS LAST, gender ASC NULLS LAST, country ASC NULLS LAST,
                     city ASC NULLS LAST, state ASC NULLS LAST, acquisition_channel ASC NULLS LAST) AS rn
        FROM (
            SELECT id AS user_id, age, array_to_string(list_transform(regexp_extract_all(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS gender, array_to_string(list_transform(regexp_extract_all(regexp_replace(country, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS country,
                   array_to_string(list_transform(regexp_extract_all(regexp_replace(city, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS city, array_to_string(list_transform(regexp_extract_all(regexp_replace(state, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS state,
                   array_to_string(list_transform(regexp_extract_all(regexp_replace(traffic_source, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS acquisition_channel, created_at AS user_created_at,
                   TIMESTAMPTZ '2025-01-01 00:00:00+00' AS warehouse_created_at
            FROM shop_users))
    WHERE rn = 1),
stg_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY sku ASC NULLS FIRST, product_name ASC NULLS LAST, brand ASC NULLS LAST,
                     product_category ASC NULLS LAST, department ASC NULLS LAST, cost ASC NULLS LAST,
                     retail_price ASC NULLS LAST, distribution_center_id ASC NULLS LAST) AS rn
        FROM (
            SELECT id AS product_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS product_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS brand,
                   array_to_string(list_transform(regexp_extract_all(regexp_replace(category, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS product_category, array_to_string(list_transform(regexp_extract_all(regexp_replace(department, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS department,
                   upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku, CAST(round(CAST(cost AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS cost, CAST(round(CAST(retail_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS retail_price,
                   distribution_center_id, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS warehouse_created_at
            FROM products))
    WHERE rn = 1)
SELECT 'stg_orders' AS model, 'user_id' AS column_name, o.user_id AS value, CAST(COUNT(*) AS BIGINT) AS failing_rows
FROM stg_orders o WHERE o.user_id IS NOT NULL AND o.user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'stg_order_items', 'order_id', i.order_id, COUNT(*) FROM stg_order_items i
WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'stg_order_items', 'product_id', i.product_id, COUNT(*) FROM stg_order_items i
WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'stg_order_items', 'user_id', i.user_id, COUNT(*) FROM stg_order_items i
WHERE i.user_id IS NOT NULL AND i.user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL) GROUP BY 3
