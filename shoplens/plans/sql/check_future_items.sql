-- check_future_items: reference statement over the raw tables, for DuckDB.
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
    WHERE rn = 1)
SELECT order_item_id, order_id, item_created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS checked_at
FROM stg_order_items WHERE item_created_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
