-- The customer CSV source after replaying its daily batches: accepted, typed rows;
-- per CustomerID the row of the last daily batch holding it, greatest Timestamp
-- within that batch (NULL lowest); NULLs filled; ties decided by the filled values.
WITH files AS (
    SELECT DISTINCT source_file, split_part(source_file, '/', 7) AS file_name,
           try_cast(split_part(source_file, '/', 4) || '-' || split_part(source_file, '/', 5) || '-'
                    || split_part(source_file, '/', 6) AS DATE) AS load_date
    FROM landing_customer_demo
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(file_name,
                   'CustomerSourceDemo_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.csv')
              THEN try_strptime(substr(file_name, 20, 19), '%Y-%m-%d_%H-%M-%S') END AS batch_ts
    FROM files
), daily AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file, max(batch_ts) AS batch_ts
    FROM stamped WHERE batch_ts IS NOT NULL GROUP BY load_date
), filled AS (
    SELECT d.batch_ts,
        c.CustomerID AS csd_CustomerID,
        coalesce(c.Timestamp, TIMESTAMP '1900-01-01 00:00:00') AS csd_Timestamp,
        coalesce(c.BirthDate, TIMESTAMP '1900-01-01 00:00:00') AS csd_BirthDate,
        coalesce(c.MaritalStatus, 'NA') AS csd_MaritalStatus,
        coalesce(c.AnnualRevenue, -1) AS csd_AnnualRevenue,
        coalesce(c.TotalChildren, -1) AS csd_TotalChildren,
        coalesce(c.NumberCarsOwned, -1) AS csd_NumberCarsOwned,
        coalesce(c.HomeOwnerFlag, -1) AS csd_HomeOwnerFlag,
        coalesce(c.Education, 'NA') AS csd_Education,
        coalesce(c.Occupation, 'NA') AS csd_Occupation,
        coalesce(c.CommuteDistance, 'NA') AS csd_CommuteDistance
    FROM ({csv_ingest}) c JOIN daily d USING (source_file)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY csd_CustomerID ORDER BY batch_ts DESC, csd_Timestamp DESC,
            csd_BirthDate DESC, csd_MaritalStatus DESC, csd_AnnualRevenue DESC, csd_TotalChildren DESC,
            csd_NumberCarsOwned DESC, csd_HomeOwnerFlag DESC, csd_Education DESC, csd_Occupation DESC,
            csd_CommuteDistance DESC) AS rn,
        min(batch_ts) OVER (PARTITION BY csd_CustomerID) AS first_ts
    FROM filled
)
SELECT * EXCLUDE (batch_ts, rn, first_ts),
    'lakehouse_etl' AS created_by, first_ts AS created_date,
    'lakehouse_etl' AS last_updated_by, batch_ts AS last_updated_date
FROM ranked WHERE rn = 1
