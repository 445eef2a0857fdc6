-- Column type changes between consecutive daily batches of the customer CSV source,
-- each batch's types inferred from its own rows (rules as infer_types.sql).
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
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file
    FROM stamped WHERE batch_ts IS NOT NULL GROUP BY load_date
), rows AS (
    SELECT d.load_date, l.* FROM landing_customer_demo l JOIN daily d USING (source_file)
), v AS (
    SELECT load_date, 'CustomerID' AS column_name, "CustomerID" AS raw FROM rows
    UNION ALL SELECT load_date, 'Timestamp', "Timestamp" FROM rows
    UNION ALL SELECT load_date, 'BirthDate', "BirthDate" FROM rows
    UNION ALL SELECT load_date, 'MaritalStatus', "MaritalStatus" FROM rows
    UNION ALL SELECT load_date, 'AnnualRevenue', "AnnualRevenue" FROM rows
    UNION ALL SELECT load_date, 'TotalChildren', "TotalChildren" FROM rows
    UNION ALL SELECT load_date, 'NumberCarsOwned', "NumberCarsOwned" FROM rows
    UNION ALL SELECT load_date, 'HomeOwnerFlag', "HomeOwnerFlag" FROM rows
    UNION ALL SELECT load_date, 'Education', "Education" FROM rows
    UNION ALL SELECT load_date, 'Occupation', "Occupation" FROM rows
    UNION ALL SELECT load_date, 'CommuteDistance', "CommuteDistance" FROM rows
), t AS (
    SELECT load_date, column_name, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS t FROM v
), s AS (
    SELECT load_date, column_name, count(t) AS n,
        bool_and(regexp_full_match(t, '-?[0-9]+')) AS all_int,
        bool_and(CASE WHEN t IS NOT NULL THEN try_cast(t AS INTEGER) IS NOT NULL END) AS fits_int,
        bool_and(CASE WHEN t IS NOT NULL THEN try_cast(t AS BIGINT) IS NOT NULL END) AS fits_long,
        bool_and(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?')) AS all_dec,
        max(length(regexp_extract(t, '^-?([0-9]*)', 1))) AS int_digits,
        max(length(regexp_extract(t, '\.([0-9]+)$', 1))) AS frac,
        bool_and(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}(\s+[0-9]{2}:[0-9]{2}:[0-9]{2})?')) AS all_ts
    FROM t GROUP BY load_date, column_name
), p AS (
    SELECT *, greatest(2, coalesce(frac, 0)) AS scale, greatest(18, int_digits + greatest(2, coalesce(frac, 0))) AS prec
    FROM s
), types AS (
    SELECT load_date, column_name,
        CASE WHEN n = 0 THEN 'string'
             WHEN all_int AND fits_int THEN 'int'
             WHEN all_int AND fits_long THEN 'bigint'
             WHEN all_dec AND prec <= 38 THEN 'decimal(' || prec || ',' || scale || ')'
             WHEN all_dec THEN 'string'
             WHEN all_ts THEN 'timestamp'
             ELSE 'string' END AS inferred_type
    FROM p
), ordered AS (
    SELECT *, lag(inferred_type) OVER (PARTITION BY column_name ORDER BY load_date) AS old_type
    FROM types
)
SELECT load_date, column_name, old_type, inferred_type AS new_type, 'changed' AS change
FROM ordered WHERE old_type IS NOT NULL AND old_type <> inferred_type
