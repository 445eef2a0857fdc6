-- Order lines after applying every well-named file (not only each day's latest) in batch-time order.
WITH files AS (
    SELECT DISTINCT source_file, split_part(source_file, '/', 7) AS file_name,
           try_cast(split_part(source_file, '/', 4) || '-' || split_part(source_file, '/', 5) || '-'
                    || split_part(source_file, '/', 6) AS DATE) AS load_date
    FROM bronze_order_detail
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(file_name,
                   'SalesOrderDetail_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.parquet')
              THEN try_strptime(substr(file_name, 18, 19), '%Y-%m-%d_%H-%M-%S') END AS batch_ts
    FROM files
), daily AS (
    SELECT source_file, batch_ts FROM stamped WHERE batch_ts IS NOT NULL
), filled AS (
    SELECT d.batch_ts,
        SalesOrderID AS sod_SalesOrderID, SalesOrderDetailID AS sod_SalesOrderDetailID,
        coalesce(OrderQty, -1) AS sod_OrderQty, coalesce(ProductID, -1) AS sod_ProductID,
        coalesce(UnitPrice, -1) AS sod_UnitPrice, coalesce(UnitPriceDiscount, -1) AS sod_UnitPriceDiscount,
        coalesce(LineTotal, -1) AS sod_LineTotal, coalesce(rowguid, 'NA') AS sod_rowguid,
        coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS sod_ModifiedDate
    FROM bronze_order_detail b JOIN daily d USING (source_file)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY sod_SalesOrderID, sod_SalesOrderDetailID ORDER BY batch_ts DESC,
            sod_ModifiedDate DESC, sod_OrderQty DESC, sod_ProductID DESC, sod_UnitPrice DESC,
            sod_UnitPriceDiscount DESC, sod_LineTotal DESC, sod_rowguid DESC) AS rn,
        min(batch_ts) OVER (PARTITION BY sod_SalesOrderID, sod_SalesOrderDetailID) AS first_ts
    FROM filled
)
SELECT * EXCLUDE (batch_ts, rn, first_ts),
    'lakehouse_etl' AS created_by, first_ts AS created_date,
    'lakehouse_etl' AS last_updated_by, batch_ts AS last_updated_date
FROM ranked WHERE rn = 1
