WITH v AS (
    SELECT 'CustomerID' AS column_name, "CustomerID" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'Timestamp' AS column_name, "Timestamp" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'BirthDate' AS column_name, "BirthDate" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'MaritalStatus' AS column_name, "MaritalStatus" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'AnnualRevenue' AS column_name, "AnnualRevenue" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'TotalChildren' AS column_name, "TotalChildren" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'NumberCarsOwned' AS column_name, "NumberCarsOwned" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'HomeOwnerFlag' AS column_name, "HomeOwnerFlag" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'Education' AS column_name, "Education" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'Occupation' AS column_name, "Occupation" AS raw FROM landing_customer_demo
    UNION ALL SELECT 'CommuteDistance' AS column_name, "CommuteDistance" AS raw FROM landing_customer_demo
), t AS (
    SELECT column_name, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS t FROM v
), s AS (
    SELECT column_name, count(t) AS n,
        bool_and(regexp_full_match(t, '-?[0-9]+')) AS all_int,
        bool_and(CASE WHEN t IS NOT NULL THEN try_cast(t AS INTEGER) IS NOT NULL END) AS fits_int,
        bool_and(CASE WHEN t IS NOT NULL THEN try_cast(t AS BIGINT) IS NOT NULL END) AS fits_long,
        bool_and(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?')) AS all_dec,
        max(length(regexp_extract(t, '^-?([0-9]*)', 1))) AS int_digits,
        max(length(regexp_extract(t, '\.([0-9]+)$', 1))) AS frac,
        bool_and(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}(\s+[0-9]{2}:[0-9]{2}:[0-9]{2})?')) AS all_ts
    FROM t GROUP BY column_name
), p AS (
    SELECT *, greatest(2, coalesce(frac, 0)) AS scale, greatest(18, int_digits + greatest(2, coalesce(frac, 0))) AS prec
    FROM s
)
SELECT column_name,
    CASE WHEN n = 0 THEN 'string'
         WHEN all_int AND fits_int THEN 'int'
         WHEN all_int AND fits_long THEN 'bigint'
         WHEN all_dec AND prec <= 38 THEN 'decimal(' || prec || ',' || scale || ')'
         WHEN all_dec THEN 'string'
         WHEN all_ts THEN 'timestamp'
         ELSE 'string' END AS inferred_type
FROM p
