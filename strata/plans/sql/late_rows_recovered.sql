WITH modified AS (
    SELECT source_file, ModifiedDate FROM bronze_customer UNION ALL SELECT source_file, ModifiedDate FROM bronze_address
    UNION ALL SELECT source_file, ModifiedDate FROM bronze_customer_address UNION ALL SELECT source_file, ModifiedDate FROM bronze_product
    UNION ALL SELECT source_file, ModifiedDate FROM bronze_product_category UNION ALL SELECT source_file, ModifiedDate FROM bronze_product_description
    UNION ALL SELECT source_file, ModifiedDate FROM bronze_model_description UNION ALL SELECT source_file, ModifiedDate FROM bronze_product_model
    UNION ALL SELECT source_file, ModifiedDate FROM bronze_order_header UNION ALL SELECT source_file, ModifiedDate FROM bronze_order_detail
), highest AS (
    SELECT f.table_name, f.source_file, f.batch_ts, max(m.ModifiedDate) AS high
    FROM ({model_files}) f JOIN modified m USING (source_file) WHERE f.batch_ts IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT a.table_name, a.source_file, max(b.high) AS mark
    FROM highest a LEFT JOIN highest b ON a.table_name = b.table_name AND b.batch_ts < a.batch_ts GROUP BY ALL
)
SELECT table_name, window_days, count(*) FILTER (ModifiedDate <= mark) AS late_rows,
    count(*) FILTER (ModifiedDate <= mark AND ModifiedDate > mark - to_hours(24 * window_days)) AS recovered_rows,
    count(*) FILTER (ModifiedDate <= mark AND ModifiedDate <= mark - to_hours(24 * window_days)) AS missed_rows
FROM marked JOIN modified USING (source_file), (VALUES (1), (3), (7), (14), (30)) w(window_days)
GROUP BY ALL
