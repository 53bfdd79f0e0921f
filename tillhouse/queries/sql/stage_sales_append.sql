SELECT * EXCLUDE (load_day, sale_date) FROM kept_sales
