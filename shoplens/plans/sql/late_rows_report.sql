-- late_rows_report: reference statement over the raw tables, for DuckDB.
WITH loads AS (
    SELECT date_trunc('month', timezone('UTC', loaded_at)) AS load_month, max(created_at) AS newest
    FROM order_items GROUP BY 1),
marks AS (
    SELECT l.load_month, (SELECT max(e.newest) FROM loads e WHERE e.load_month < l.load_month) AS high_water_mark
    FROM loads l)
SELECT i.id, i.created_at, i.loaded_at, m.high_water_mark
FROM order_items i JOIN marks m ON m.load_month = date_trunc('month', timezone('UTC', i.loaded_at))
WHERE i.created_at <= m.high_water_mark
