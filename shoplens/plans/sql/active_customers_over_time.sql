-- active_customers_over_time: reference statement over the raw tables, for DuckDB.
WITH stg_order_items AS (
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
enriched AS (
    SELECT i.order_item_id, i.order_id, i.user_id, i.product_id, i.item_status, i.sale_price,
           i.item_created_at, i.returned_at, p.product_name, p.product_category, p.brand, p.department,
           p.cost, p.retail_price, u.acquisition_channel, u.country, u.city, u.state, u.gender, u.age,
           u.user_created_at,
           CAST(date_trunc('month', timezone('UTC', i.item_created_at)) AS DATE) AS order_month,
           CAST(timezone('UTC', i.item_created_at) AS DATE) AS order_date,
           CAST(i.sale_price - p.cost AS DECIMAL(18,2)) AS item_margin,
           i.item_status NOT IN ('Cancelled', 'Returned') AS is_revenue_item,
           i.item_status = 'Returned' AS is_returned,
           i.item_status = 'Cancelled' AS is_cancelled,
           i.warehouse_created_at
    FROM stg_order_items i
    JOIN stg_products p ON i.product_id = p.product_id
    JOIN stg_users u ON i.user_id = u.user_id),
buys AS (SELECT DISTINCT user_id, order_date FROM enriched WHERE is_revenue_item),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(order_date) FROM buys)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS order_month),
ends AS (SELECT order_month, CAST(order_month + INTERVAL 1 MONTH AS DATE) AS d FROM months),
latest AS (
    SELECT e.order_month, e.d, b.user_id, max(b.order_date) AS last_order
    FROM ends e JOIN buys b ON b.order_date < e.d GROUP BY ALL),
bought AS (
    SELECT order_month, count(*) FILTER (last_order >= d - 90) AS active, count(*) FILTER (last_order < d - 90) AS lapsed
    FROM latest GROUP BY order_month),
never AS (
    SELECT e.order_month, count(*) AS n
    FROM ends e JOIN stg_users u ON CAST(timezone('UTC', u.user_created_at) AS DATE) < e.d
    WHERE NOT EXISTS (SELECT 1 FROM buys b WHERE b.user_id = u.user_id AND b.order_date < e.d)
    GROUP BY e.order_month)
SELECT e.order_month, coalesce(b.active, 0), coalesce(b.lapsed, 0), coalesce(n.n, 0)
FROM ends e LEFT JOIN bought b USING (order_month) LEFT JOIN never n USING (order_month)
