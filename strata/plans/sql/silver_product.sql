-- Product after replaying the daily batches (see silver_order_header.sql).
WITH files AS (
    SELECT DISTINCT source_file, split_part(source_file, '/', 7) AS file_name,
           try_cast(split_part(source_file, '/', 4) || '-' || split_part(source_file, '/', 5) || '-'
                    || split_part(source_file, '/', 6) AS DATE) AS load_date
    FROM bronze_product
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(file_name,
                   'Product_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.parquet')
              THEN try_strptime(substr(file_name, 9, 19), '%Y-%m-%d_%H-%M-%S') END AS batch_ts
    FROM files
), daily AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file, max(batch_ts) AS batch_ts
    FROM stamped WHERE batch_ts IS NOT NULL GROUP BY load_date
), filled AS (
    SELECT d.batch_ts,
        ProductID AS p_ProductID,
        coalesce(Name, 'NA') AS p_Name,
        coalesce(ProductNumber, 'NA') AS p_ProductNumber,
        coalesce(Color, 'NA') AS p_Color,
        coalesce(StandardCost, -1) AS p_StandardCost,
        coalesce(ListPrice, -1) AS p_ListPrice,
        coalesce(Size, 'NA') AS p_Size,
        coalesce(Weight, -1) AS p_Weight,
        coalesce(ProductCategoryID, -1) AS p_ProductCategoryID,
        coalesce(ProductModelID, -1) AS p_ProductModelID,
        coalesce(SellStartDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_SellStartDate,
        coalesce(SellEndDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_SellEndDate,
        coalesce(DiscontinuedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_DiscontinuedDate,
        coalesce(rowguid, 'NA') AS p_rowguid,
        coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_ModifiedDate
    FROM bronze_product b JOIN daily d USING (source_file)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY p_ProductID ORDER BY batch_ts DESC, p_ModifiedDate DESC, p_Name DESC, p_ProductNumber DESC, p_Color DESC, p_StandardCost DESC, p_ListPrice DESC, p_Size DESC, p_Weight DESC, p_ProductCategoryID DESC, p_ProductModelID DESC, p_SellStartDate DESC, p_SellEndDate DESC, p_DiscontinuedDate DESC, p_rowguid DESC) AS rn,
        min(batch_ts) OVER (PARTITION BY p_ProductID) AS first_ts
    FROM filled
)
SELECT * EXCLUDE (batch_ts, rn, first_ts),
    'lakehouse_etl' AS created_by, first_ts AS created_date,
    'lakehouse_etl' AS last_updated_by, batch_ts AS last_updated_date
FROM ranked WHERE rn = 1
