-- stage_orders: reference statement over the raw tables, for DuckDB.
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
    WHERE rn = 1)
SELECT * FROM stg_orders
