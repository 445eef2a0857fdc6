SELECT 'OnlineOrderFlag' AS column_name, count(*) AS null_count FROM bronze_order_header
WHERE OnlineOrderFlag IS NULL HAVING count(*) > 0
