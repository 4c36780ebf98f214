-- source_freshness: reference statement over the raw tables, for DuckDB.
SELECT source_table, max_created_at,
       epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') / 3600000000.0 - epoch_us(max_created_at) / 3600000000.0 AS age_hours,
       CASE WHEN max_created_at IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max_created_at) <= 24 * 3600000000 THEN 'pass'
            WHEN epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max_created_at) <= 72 * 3600000000 THEN 'warn'
            ELSE 'error' END AS status
FROM (
    SELECT 'shop_orders' AS source_table, max(created_at) AS max_created_at FROM shop_orders
    UNION ALL SELECT 'order_items', max(created_at) FROM order_items
    UNION ALL SELECT 'shop_users', max(created_at) FROM shop_users)
