-- The customer CSV rows with typed values and the first column that does not fit
-- (NULL when the row is accepted). Text is trimmed of edge white space before
-- typing; a run of white space inside a timestamp counts as one space.
WITH trimmed AS (
    SELECT *,
        regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS t_id,
        regexp_replace(Timestamp, '^\s+|\s+$', '', 'g') AS t_ts,
        regexp_replace(BirthDate, '^\s+|\s+$', '', 'g') AS t_birth,
        regexp_replace(AnnualRevenue, '^\s+|\s+$', '', 'g') AS t_revenue,
        regexp_replace(TotalChildren, '^\s+|\s+$', '', 'g') AS t_children,
        regexp_replace(NumberCarsOwned, '^\s+|\s+$', '', 'g') AS t_cars,
        regexp_replace(HomeOwnerFlag, '^\s+|\s+$', '', 'g') AS t_owner
    FROM landing_customer_demo
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_id, '-?[0-9]+') THEN try_cast(t_id AS BIGINT) END AS v_id,
        CASE WHEN regexp_full_match(t_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(t_ts, '%Y-%m-%d')
             WHEN regexp_full_match(t_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}\s+[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(regexp_replace(t_ts, '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS v_ts,
        CASE WHEN regexp_full_match(t_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(t_birth, '%Y-%m-%d')
             WHEN regexp_full_match(t_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}\s+[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(regexp_replace(t_birth, '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS v_birth,
        CASE WHEN regexp_full_match(t_revenue, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(t_revenue AS DECIMAL(18, 2)) END AS v_revenue,
        CASE WHEN regexp_full_match(t_children, '-?[0-9]+') THEN try_cast(t_children AS INTEGER) END AS v_children,
        CASE WHEN regexp_full_match(t_cars, '-?[0-9]+') THEN try_cast(t_cars AS INTEGER) END AS v_cars,
        CASE WHEN regexp_full_match(t_owner, '-?[0-9]+') THEN try_cast(t_owner AS INTEGER) END AS v_owner
    FROM trimmed
)
SELECT *,
    CASE WHEN CustomerID IS NULL OR t_id = '' THEN 'CustomerID'
         WHEN v_id IS NULL THEN 'CustomerID'
         WHEN Timestamp IS NOT NULL AND v_ts IS NULL THEN 'Timestamp'
         WHEN BirthDate IS NOT NULL AND v_birth IS NULL THEN 'BirthDate'
         WHEN AnnualRevenue IS NOT NULL AND v_revenue IS NULL THEN 'AnnualRevenue'
         WHEN TotalChildren IS NOT NULL AND v_children IS NULL THEN 'TotalChildren'
         WHEN NumberCarsOwned IS NOT NULL AND v_cars IS NULL THEN 'NumberCarsOwned'
         WHEN HomeOwnerFlag IS NOT NULL AND v_owner IS NULL THEN 'HomeOwnerFlag'
    END AS bad_column
FROM typed
