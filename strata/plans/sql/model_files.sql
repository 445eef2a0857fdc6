-- Landed files of all sources, product models included.
SELECT source_file, table_name, source_name, load_date, row_count, batch_ts FROM ({landed_files})
UNION ALL
SELECT source_file, 'bronze_product_model', 'ProductModel',
    make_date(CAST(split_part(source_file, '/', 4) AS INTEGER), CAST(split_part(source_file, '/', 5) AS INTEGER), CAST(split_part(source_file, '/', 6) AS INTEGER)),
    count(*), try_strptime(regexp_extract(source_file, '/ProductModel_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.parquet$', 1), '%Y-%m-%d_%H-%M-%S')
FROM bronze_product_model GROUP BY source_file
