WITH v AS (
    UNPIVOT (SELECT * EXCLUDE (source_file) FROM landing_customer_demo)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), d AS (SELECT DISTINCT column_name, value FROM v WHERE value IS NOT NULL)
SELECT column_name, value FROM d
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY value) <= 100
