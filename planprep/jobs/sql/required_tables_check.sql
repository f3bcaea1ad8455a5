-- Which of the tables that the checks rely on are in the folder.
SELECT TABLE_NAME, TABLE_NAME IN (SELECT view_name FROM duckdb_views() WHERE NOT internal) AS EXISTED
FROM (VALUES ('in_product_attr'), ('in_location_attr'), ('in_customer_attr'), ('in_distr_channel_attr'), ('in_promo_attr'),
             ('in_customer_life'), ('in_location_life'), ('in_product_life'), ('in_sales'), ('in_stock'),
             ('in_sell_in'), ('in_sell_out'), ('in_product'), ('in_location'), ('in_customer'),
             ('in_distr_channel')) t(TABLE_NAME)
