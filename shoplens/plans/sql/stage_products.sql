-- stage_products: reference statement over the raw tables, for DuckDB.
WITH stg_products AS (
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
SELECT * FROM stg_products
