-- location_migrations: reference statement over the raw tables, for DuckDB.
WITH marked AS (
    SELECT id, age, gender, city, state, country, traffic_source, created_at, extracted_at, is_deleted,
           NOT is_deleted AND (lag(is_deleted) OVER w IS NULL OR lag(is_deleted) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR country IS DISTINCT FROM lag(country) OVER w) AS opens
    FROM user_extracts WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
events AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS next_event
    FROM marked WHERE opens OR is_deleted),
snp AS (
SELECT id, age, gender, city, state, country, traffic_source, created_at, sha256(id::VARCHAR || '|' || epoch_us(extracted_at)::VARCHAR) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, next_event AS valid_to
FROM events WHERE opens),
prev AS (
    SELECT city, state, country,
           lag(city) OVER w AS from_city, lag(state) OVER w AS from_state, lag(country) OVER w AS from_country,
           lag(valid_from) OVER w AS prev_from
    FROM snp WINDOW w AS (PARTITION BY id ORDER BY valid_from))
SELECT from_city, from_state, from_country, city AS to_city, state AS to_state, country AS to_country,
       CAST(COUNT(*) AS BIGINT) AS moves
FROM prev
WHERE prev_from IS NOT NULL AND (city IS DISTINCT FROM from_city OR state IS DISTINCT FROM from_state
      OR country IS DISTINCT FROM from_country)
GROUP BY 1, 2, 3, 4, 5, 6
