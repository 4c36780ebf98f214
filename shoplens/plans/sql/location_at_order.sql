-- location_at_order: reference statement over the raw tables, for DuckDB.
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
marked AS (
    SELECT id, age, gender, city, state, country, traffic_source, created_at, extracted_at, is_deleted,
           NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR country IS DISTINCT FROM lag(country) OVER w) AS opens
    FROM user_extracts WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
events AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS next_event
    FROM marked WHERE opens OR is_deleted),
snp_users AS (
SELECT id, age, gender, city, state, country, traffic_source, created_at, sha256(id::VARCHAR || '|' || epoch_us(extracted_at)::VARCHAR) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, next_event AS valid_to
FROM events WHERE opens)
SELECT o.order_id, o.user_id, o.order_created_at, s.city, s.state, s.country
FROM stg_orders o
LEFT JOIN snp_users s ON s.id = o.user_id AND s.valid_from <= o.order_created_at
     AND (s.valid_to IS NULL OR o.order_created_at < s.valid_to)
