-- Customer after replaying the daily batches (see silver_order_header.sql).
WITH files AS (
    SELECT DISTINCT source_file, split_part(source_file, '/', 7) AS file_name,
           try_cast(split_part(source_file, '/', 4) || '-' || split_part(source_file, '/', 5) || '-'
                    || split_part(source_file, '/', 6) AS DATE) AS load_date
    FROM bronze_customer
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(file_name,
                   'Customer_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.parquet')
              THEN try_strptime(substr(file_name, 10, 19), '%Y-%m-%d_%H-%M-%S') END AS batch_ts
    FROM files
), daily AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file, max(batch_ts) AS batch_ts
    FROM stamped WHERE batch_ts IS NOT NULL GROUP BY load_date
), filled AS (
    SELECT d.batch_ts,
        CustomerID AS c_CustomerID,
        NameStyle AS c_NameStyle,
        coalesce(Title, 'NA') AS c_Title,
        coalesce(FirstName, 'NA') AS c_FirstName,
        coalesce(MiddleName, 'NA') AS c_MiddleName,
        coalesce(LastName, 'NA') AS c_LastName,
        coalesce(Suffix, 'NA') AS c_Suffix,
        coalesce(CompanyName, 'NA') AS c_CompanyName,
        coalesce(SalesPerson, 'NA') AS c_SalesPerson,
        coalesce(EmailAddress, 'NA') AS c_EmailAddress,
        coalesce(Phone, 'NA') AS c_Phone,
        coalesce(PasswordHash, 'NA') AS c_PasswordHash,
        coalesce(PasswordSalt, 'NA') AS c_PasswordSalt,
        coalesce(rowguid, 'NA') AS c_rowguid,
        coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS c_ModifiedDate
    FROM bronze_customer b JOIN daily d USING (source_file)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY c_CustomerID ORDER BY batch_ts DESC, c_ModifiedDate DESC, c_NameStyle DESC NULLS LAST, c_Title DESC, c_FirstName DESC, c_MiddleName DESC, c_LastName DESC, c_Suffix DESC, c_CompanyName DESC, c_SalesPerson DESC, c_EmailAddress DESC, c_Phone DESC, c_PasswordHash DESC, c_PasswordSalt DESC, c_rowguid DESC) AS rn,
        min(batch_ts) OVER (PARTITION BY c_CustomerID) AS first_ts
    FROM filled
)
SELECT * EXCLUDE (batch_ts, rn, first_ts),
    'lakehouse_etl' AS created_by, first_ts AS created_date,
    'lakehouse_etl' AS last_updated_by, batch_ts AS last_updated_date
FROM ranked WHERE rn = 1
