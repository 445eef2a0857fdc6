WITH sources AS (
    SELECT 'bronze_customer' AS t, any_value(split_part(source_file, '/', 3)) AS source_name FROM bronze_customer
    UNION ALL SELECT 'bronze_address', any_value(split_part(source_file, '/', 3)) FROM bronze_address
    UNION ALL SELECT 'bronze_customer_address', any_value(split_part(source_file, '/', 3)) FROM bronze_customer_address
    UNION ALL SELECT 'bronze_product', any_value(split_part(source_file, '/', 3)) FROM bronze_product
    UNION ALL SELECT 'bronze_product_category', any_value(split_part(source_file, '/', 3)) FROM bronze_product_category
    UNION ALL SELECT 'bronze_product_description', any_value(split_part(source_file, '/', 3)) FROM bronze_product_description
    UNION ALL SELECT 'bronze_model_description', any_value(split_part(source_file, '/', 3)) FROM bronze_model_description
    UNION ALL SELECT 'bronze_order_header', any_value(split_part(source_file, '/', 3)) FROM bronze_order_header
    UNION ALL SELECT 'bronze_order_detail', any_value(split_part(source_file, '/', 3)) FROM bronze_order_detail
    UNION ALL SELECT 'landing_customer_demo', any_value(split_part(source_file, '/', 3)) FROM landing_customer_demo
)
SELECT s.source_name, c.column_name,
    lower(regexp_replace(s.source_name, '[^A-Z]', '', 'g')) || '_' || c.column_name AS prefixed_name
FROM information_schema.columns c JOIN sources s ON c.table_name = s.t
WHERE c.column_name <> 'source_file'
