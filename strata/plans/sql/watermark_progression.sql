WITH files AS (SELECT * FROM ({landed_files}) WHERE table_name = 'bronze_order_header'),
daily AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file
    FROM files WHERE batch_ts IS NOT NULL GROUP BY load_date
),
per_batch AS (
    SELECT d.load_date, d.source_file, count(*) AS rows, max(b.ModifiedDate) AS batch_max
    FROM bronze_order_header b JOIN daily d USING (source_file) GROUP BY ALL
),
marks AS (
    SELECT *, max(batch_max) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before
    FROM per_batch
)
SELECT m.load_date, m.source_file, m.rows, m.watermark_before,
    greatest(m.watermark_before, m.batch_max) AS watermark_after,
    (SELECT count(*) FROM bronze_order_header b WHERE b.source_file = m.source_file
        AND b.ModifiedDate <= m.watermark_before) AS late_rows
FROM marks m
