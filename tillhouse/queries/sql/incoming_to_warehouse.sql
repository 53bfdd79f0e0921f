WITH new_files AS (SELECT * FROM judged_files WHERE batch_date > (SELECT max(day) FROM loads)),
new_rows AS (
    SELECT * FROM new_files JOIN csv_rows USING (file_id) WHERE reason IS NULL AND NOT is_header
),
all_store_information AS (
    SELECT * FROM store_information
    UNION ALL SELECT
        nullif(fields[list_position(names, 'store_id')], ''),
        nullif(fields[list_position(names, 'store_name')], ''),
        nullif(fields[list_position(names, 'region')], ''),
        nullif(fields[list_position(names, 'ownership_model')], ''),
        nullif(fields[list_position(names, 'opening_date')], ''),
        nullif(fields[list_position(names, 'city')], ''),
        nullif(fields[list_position(names, 'state')], ''),
        nullif(fields[list_position(names, 'country')], ''),
        nullif(fields[list_position(names, 'latitude')], ''),
        nullif(fields[list_position(names, 'longitude')], ''),
        nullif(fields[list_position(names, 'store_status')], ''),
        batch_date
    FROM new_rows WHERE file_name = 'store_information.csv'
),
all_product_master AS (
    SELECT * FROM product_master
    UNION ALL SELECT
        nullif(fields[list_position(names, 'product_sk')], ''),
        nullif(fields[list_position(names, 'product_code')], ''),
        nullif(fields[list_position(names, 'product_name')], ''),
        nullif(fields[list_position(names, 'category')], ''),
        nullif(fields[list_position(names, 'subcategory')], ''),
        nullif(fields[list_position(names, 'brand')], ''),
        nullif(fields[list_position(names, 'launch_date')], ''),
        nullif(fields[list_position(names, 'mrp')], ''),
        nullif(fields[list_position(names, 'tax_pct')], ''),
        nullif(fields[list_position(names, 'product_status')], ''),
        nullif(fields[list_position(names, 'last_price_revision')], ''),
        batch_date
    FROM new_rows WHERE file_name = 'product_master.csv'
),
all_customer_management_system AS (
    SELECT * FROM customer_management_system
    UNION ALL SELECT
        nullif(fields[list_position(names, 'customer_sk')], ''),
        nullif(fields[list_position(names, 'customer_id')], ''),
        nullif(fields[list_position(names, 'customer_name')], ''),
        nullif(fields[list_position(names, 'dob')], ''),
        nullif(fields[list_position(names, 'gender')], ''),
        nullif(fields[list_position(names, 'kyc_type')], ''),
        nullif(fields[list_position(names, 'kyc_number')], ''),
        nullif(fields[list_position(names, 'onboard_date')], ''),
        nullif(fields[list_position(names, 'status')], ''),
        nullif(fields[list_position(names, 'loyalty_tier')], ''),
        nullif(fields[list_position(names, 'city')], ''),
        nullif(fields[list_position(names, 'state')], ''),
        nullif(fields[list_position(names, 'country')], ''),
        nullif(fields[list_position(names, 'email')], ''),
        nullif(fields[list_position(names, 'phone')], ''),
        nullif(fields[list_position(names, 'last_updated_ts')], ''),
        nullif(fields[list_position(names, 'gdpr_opt_out')], ''),
        batch_date
    FROM new_rows WHERE file_name = 'customer_management_system.csv'
),
all_sales_transaction AS (
    SELECT * FROM sales_transaction
    UNION ALL SELECT
        nullif(fields[list_position(names, 'sales_id')], ''),
        nullif(fields[list_position(names, 'order_id')], ''),
        nullif(fields[list_position(names, 'transaction_ts')], ''),
        nullif(fields[list_position(names, 'sales_channel')], ''),
        nullif(fields[list_position(names, 'customer_id')], ''),
        nullif(fields[list_position(names, 'product_code')], ''),
        nullif(fields[list_position(names, 'store_id')], ''),
        nullif(fields[list_position(names, 'quantity')], ''),
        nullif(fields[list_position(names, 'gross_amount')], ''),
        nullif(fields[list_position(names, 'discount_amount')], ''),
        nullif(fields[list_position(names, 'tax_amount')], ''),
        nullif(fields[list_position(names, 'net_amount')], ''),
        nullif(fields[list_position(names, 'payment_mode')], ''),
        nullif(fields[list_position(names, 'order_status')], ''),
        nullif(fields[list_position(names, 'return_reason')], ''),
        batch_date
    FROM new_rows WHERE file_name = 'sales_transaction.csv'
),
counters AS (
    WITH store_information AS (SELECT * FROM all_store_information),
    product_master AS (SELECT * FROM all_product_master),
    customer_management_system AS (SELECT * FROM all_customer_management_system),
    sales_transaction AS (SELECT * FROM all_sales_transaction)
    SELECT * FROM (
        -- include shared_relations
        SELECT *,
            (SELECT sum(net_amount) FROM lines WHERE lines.batch_date = counted.batch_date) AS net
        FROM load_counters counted
    )
),
folders AS (
    SELECT batch_date, count(*) - count(reason) AS files_processed, count(reason) AS files_junk
    FROM new_files
    GROUP BY batch_date
)
SELECT batch_date, 'SUCCESS' AS status, files_processed, files_junk,
    if(files_processed = 0, NULL, ifnull(COLUMNS('^(.*_rows_.*|dim_.*)$'), 0)) AS '\1',
    if(files_processed = 0, NULL, ifnull(net, 0))::DECIMAL(22, 2) AS net_appended,
    if(files_processed = 0, 'No valid files found', NULL) AS error_message
FROM folders LEFT JOIN counters USING (batch_date)
