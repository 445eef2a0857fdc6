-- A stopped and restarted daily load ends with the same order-line silver table.
SELECT * FROM ({silver_order_detail})
