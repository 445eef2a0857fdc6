SELECT *, 'bronze/SalesLT/SalesOrderHeader/2026/04/01/SalesOrderHeader_2026-04-01_06-00-00.parquet' AS source_file
FROM ({order_header_stand_in})
