-- ProductModel after replaying the daily batches (see silver_order_header.sql).
WITH files AS (
    SELECT DISTINCT source_file, split_part(source_file, '/', 7) AS file_name,
           try_cast(split_part(source_file, '/', 4) || '-' || split_part(source_file, '/', 5) || '-'
                    || split_part(source_file, '/', 6) AS DATE) AS load_date
    FROM bronze_product_model
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(file_name,
                   'ProductModel_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.parquet')
              THEN try_strptime(substr(file_name, 14, 19), '%Y-%m-%d_%H-%M-%S') END AS batch_ts
    FROM files
), daily AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file, max(batch_ts) AS batch_ts
    FROM stamped WHERE batch_ts IS NOT NULL GROUP BY load_date
), filled AS (
    SELECT d.batch_ts,
        ProductModelID AS pm_ProductModelID,
        coalesce(CatalogDescription, 'NA') AS pm_CatalogDescription,
        coalesce(Name, 'NA') AS pm_Name,
        coalesce(rowguid, 'NA') AS pm_rowguid,
        coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS pm_ModifiedDate
    FROM bronze_product_model b JOIN daily d USING (source_file)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY pm_ProductModelID ORDER BY batch_ts DESC, pm_ModifiedDate DESC, pm_CatalogDescription DESC, pm_Name DESC, pm_rowguid DESC) AS rn,
        min(batch_ts) OVER (PARTITION BY pm_ProductModelID) AS first_ts
    FROM filled
)
SELECT * EXCLUDE (batch_ts, rn, first_ts),
    'lakehouse_etl' AS created_by, first_ts AS created_date,
    'lakehouse_etl' AS last_updated_by, batch_ts AS last_updated_date
FROM ranked WHERE rn = 1
