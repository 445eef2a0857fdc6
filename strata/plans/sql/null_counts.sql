UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM bronze_order_header) ON COLUMNS(*) INTO NAME column_name VALUE null_count
