-- stage_users: reference statement over the raw tables, for DuckDB.
WITH stg_users AS (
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
    WHERE rn = 1)
SELECT * FROM stg_users
