-- incremental_stage_order_items: reference statement over the raw tables, for DuckDB.
WITH loads AS (
    SELECT date_trunc('month', timezone('UTC', loaded_at)) AS load_month, max(created_at) AS newest
    FROM order_items GROUP BY 1),
marks AS (
    SELECT l.load_month, (SELECT max(e.newest) FROM loads e WHERE e.load_month < l.load_month) AS high_water_mark
    FROM loads l),
taken AS (
    SELECT i.*, m.load_month FROM order_items i
    JOIN marks m ON m.load_month = date_trunc('month', timezone('UTC', i.loaded_at))
    WHERE m.high_water_mark IS NULL OR i.created_at > m.high_water_mark),
cleaned AS (
    SELECT id AS order_item_id, order_id, user_id, product_id, array_to_string(list_transform(regexp_extract_all(regexp_replace(status, '^\s+|\s+$', '', 'g'), '[\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+|[^\s!"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS item_status,
           CAST(round(CAST(sale_price AS DECIMAL(38,9)), 2) AS DECIMAL(18,2)) AS sale_price, created_at AS item_created_at, shipped_at, delivered_at,
           returned_at, timezone('UTC', load_month + INTERVAL 1 MONTH) AS warehouse_created_at
    FROM taken)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY item_created_at DESC, order_id ASC NULLS LAST, user_id ASC NULLS LAST, product_id ASC NULLS LAST,
                 item_status ASC NULLS LAST, sale_price ASC NULLS LAST, shipped_at ASC NULLS LAST,
                 delivered_at ASC NULLS LAST, returned_at ASC NULLS LAST, warehouse_created_at ASC NULLS LAST) AS rn
    FROM cleaned)
WHERE rn = 1
