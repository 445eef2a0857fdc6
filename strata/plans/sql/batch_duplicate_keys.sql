SELECT source_file, SalesOrderID, SalesOrderDetailID, count(*) AS row_count,
    count(DISTINCT (SalesOrderID, SalesOrderDetailID, OrderQty, ProductID, UnitPrice, UnitPriceDiscount,
                    LineTotal, rowguid, ModifiedDate, source_file)) AS distinct_rows,
    max(ModifiedDate) AS latest_modified
FROM bronze_order_detail
GROUP BY source_file, SalesOrderID, SalesOrderDetailID
HAVING count(*) > 1
