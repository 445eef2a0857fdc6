SELECT *, DATE '2026-01-01' AS load_date FROM bronze_order_detail WHERE source_file LIKE '%/2026/01/01/%'
