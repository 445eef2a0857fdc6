WITH files AS (SELECT * FROM ({landed_files}) WHERE table_name = 'bronze_order_header'),
daily AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file
    FROM files WHERE batch_ts IS NOT NULL GROUP BY load_date
),
batch_keys AS (
    SELECT DISTINCT d.load_date, d.source_file, b.SalesOrderID
    FROM bronze_order_header b JOIN daily d USING (source_file)
),
first_seen AS (SELECT SalesOrderID, min(load_date) AS first_date FROM batch_keys GROUP BY SalesOrderID)
SELECT k.load_date, k.source_file,
    count(*) FILTER (WHERE f.first_date < k.load_date) AS updated,
    count(*) FILTER (WHERE f.first_date = k.load_date) AS inserted,
    (SELECT count(*) FROM first_seen f2 WHERE f2.first_date < k.load_date)
        - count(*) FILTER (WHERE f.first_date < k.load_date) AS untouched
FROM batch_keys k JOIN first_seen f USING (SalesOrderID)
GROUP BY k.load_date, k.source_file
