-- Typed, valid and kept rows of each feed, the versions of the dimensions, and the keyed sales.
WITH store_read AS (
    SELECT *,
        CASE WHEN opening_date SIMILAR TO '\d{4}-\d{2}-\d{2}' AND opening_date NOT LIKE '0000%'
            THEN TRY_CAST(opening_date AS DATE) END AS t_opening_date,
        CASE WHEN latitude SIMILAR TO '-?\d+(\.\d+)?'
            THEN TRY_CAST(latitude AS DECIMAL(9, 6)) END AS t_latitude,
        CASE WHEN longitude SIMILAR TO '-?\d+(\.\d+)?'
            THEN TRY_CAST(longitude AS DECIMAL(9, 6)) END AS t_longitude
    FROM store_information
),
store_judged AS (
    SELECT *,
        CASE
            WHEN batch_date IS NOT NULL AND (
                opening_date NOT SIMILAR TO '|\d{4}-\d{2}-\d{2}'
                OR latitude NOT SIMILAR TO '|-?\d+(\.\d+)?'
                OR longitude NOT SIMILAR TO '|-?\d+(\.\d+)?'
            ) THEN 'invalid_date_or_coordinates'
            WHEN coalesce(store_id, '') = '' OR (batch_date IS NOT NULL AND '' IN (
                coalesce(opening_date, ''), coalesce(latitude, ''), coalesce(longitude, '')
            )) THEN 'missing_required_value'
            WHEN (opening_date <> '' AND t_opening_date IS NULL)
                OR (latitude <> '' AND t_latitude IS NULL)
                OR (longitude <> '' AND t_longitude IS NULL) THEN 'uncastable_value'
            WHEN store_id = 'UNKNOWN' THEN 'reserved_key'
        END AS defect
    FROM store_read
),
store_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY store_id, batch_date, defect IS NULL
        ORDER BY store_name, region, ownership_model, opening_date, city, state, country,
            latitude, longitude, store_status
    ) AS place
    FROM store_judged
),
kept_stores AS (
    SELECT store_id, store_name, region, ownership_model, t_opening_date AS opening_date, city,
        state, country, t_latitude AS latitude, t_longitude AS longitude, store_status, batch_date,
        coalesce(batch_date, DATE '-infinity') AS load_day
    FROM store_ranked
    WHERE defect IS NULL AND place = 1
),
latest_stores AS (
    SELECT *, min(load_day) OVER (PARTITION BY store_id) AS first_load_day
    FROM kept_stores
    QUALIFY load_day = max(load_day) OVER (PARTITION BY store_id)
),
product_read AS (
    SELECT *,
        CASE WHEN product_sk SIMILAR TO '-?\d+' THEN TRY_CAST(product_sk AS INTEGER) END AS t_sk,
        CASE WHEN launch_date SIMILAR TO '\d{4}-\d{2}-\d{2}' AND launch_date NOT LIKE '0000%'
            THEN TRY_CAST(launch_date AS DATE) END AS t_launch_date,
        CASE WHEN mrp SIMILAR TO '-?\d+(\.\d+)?' THEN TRY_CAST(mrp AS DECIMAL(10, 2)) END AS t_mrp,
        CASE WHEN tax_pct SIMILAR TO '-?\d+(\.\d+)?'
            THEN TRY_CAST(tax_pct AS DECIMAL(5, 2)) END AS t_tax,
        CASE WHEN last_price_revision SIMILAR TO '\d{4}-\d{2}-\d{2}'
            AND last_price_revision NOT LIKE '0000%'
            THEN TRY_CAST(last_price_revision AS DATE) END AS t_revision
    FROM product_master
),
product_judged AS (
    SELECT *,
        CASE
            WHEN batch_date IS NOT NULL AND (
                product_sk NOT SIMILAR TO '\d*' OR mrp NOT SIMILAR TO '|\d+(\.\d+)?'
                OR tax_pct NOT SIMILAR TO '|\d+(\.\d+)?'
                OR launch_date NOT SIMILAR TO '|\d{4}-\d{2}-\d{2}'
                OR last_price_revision NOT SIMILAR TO '|\d{4}-\d{2}-\d{2}'
            ) THEN 'invalid_numeric_or_date'
            WHEN '' IN (coalesce(product_code, ''), coalesce(launch_date, ''))
                OR (batch_date IS NOT NULL AND '' IN (
                    coalesce(product_sk, ''), coalesce(mrp, ''), coalesce(tax_pct, ''),
                    coalesce(last_price_revision, '')
                )) THEN 'missing_required_value'
            WHEN t_launch_date IS NULL OR (product_sk <> '' AND t_sk IS NULL)
                OR (mrp <> '' AND t_mrp IS NULL) OR (tax_pct <> '' AND t_tax IS NULL)
                OR (last_price_revision <> '' AND t_revision IS NULL) THEN 'uncastable_value'
            WHEN product_code = 'UNKNOWN' THEN 'reserved_key'
        END AS defect
    FROM product_read
),
product_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_code, batch_date, defect IS NULL
        ORDER BY t_sk, product_sk, product_name, category, subcategory, brand, launch_date, mrp,
            tax_pct, product_status, last_price_revision
    ) AS place
    FROM product_judged
),
kept_products AS (
    SELECT t_sk AS product_sk, product_code, product_name, category, subcategory, brand,
        t_launch_date AS launch_date, t_mrp AS mrp, t_tax AS tax_pct, product_status,
        t_revision AS last_price_revision, batch_date,
        coalesce(batch_date, DATE '-infinity') AS load_day
    FROM product_ranked
    WHERE defect IS NULL AND place = 1
),
product_states AS (
    SELECT *, struct_pack(
        product_name, category, subcategory, brand, launch_date, mrp, tax_pct, product_status,
        last_price_revision
    ) AS tracked
    FROM kept_products
),
product_versions AS (
    SELECT *,
        coalesce(lead(valid_from) OVER by_load - 1, DATE '9999-12-31') AS valid_to,
        lead(valid_from) OVER by_load IS NULL AS is_current,
        row_number() OVER by_load AS version_no
    FROM (
        SELECT *, coalesce(batch_date, launch_date) AS valid_from
        FROM product_states
        QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY product_code ORDER BY load_day)
    )
    WINDOW by_load AS (PARTITION BY product_code ORDER BY load_day)
),
customer_read AS (
    SELECT *,
        CASE WHEN customer_sk SIMILAR TO '-?\d+' THEN TRY_CAST(customer_sk AS INTEGER) END AS t_sk,
        CASE WHEN dob SIMILAR TO '\d{2}-\d{2}-\d{4}' AND dob NOT LIKE '%0000'
            THEN try_strptime(dob, '%d-%m-%Y')::DATE END AS t_dob,
        CASE WHEN onboard_date SIMILAR TO '\d{2}-\d{2}-\d{4}' AND onboard_date NOT LIKE '%0000'
            THEN try_strptime(onboard_date, '%d-%m-%Y')::DATE END AS t_onboard_date
    FROM customer_management_system
),
customer_judged AS (
    SELECT *,
        CASE
            WHEN batch_date IS NOT NULL AND (
                customer_sk NOT SIMILAR TO '\d*' OR dob NOT SIMILAR TO '|\d{2}-\d{2}-\d{4}'
                OR onboard_date NOT SIMILAR TO '|\d{2}-\d{2}-\d{4}'
            ) THEN 'invalid_date_or_sk'
            WHEN '' IN (coalesce(customer_id, ''), coalesce(onboard_date, ''))
                OR (batch_date IS NOT NULL AND '' IN (coalesce(customer_sk, ''), coalesce(dob, '')))
                THEN 'missing_required_value'
            WHEN t_onboard_date IS NULL OR (customer_sk <> '' AND t_sk IS NULL)
                OR (dob <> '' AND t_dob IS NULL) THEN 'uncastable_value'
            WHEN customer_id = 'UNKNOWN' THEN 'reserved_key'
        END AS defect
    FROM customer_read
),
customer_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, batch_date, defect IS NULL
        ORDER BY t_sk, customer_sk, customer_name, dob, gender, kyc_type, kyc_number, onboard_date,
            status, loyalty_tier, city, state, country, email, phone, last_updated_ts, gdpr_opt_out
    ) AS place
    FROM customer_judged
),
kept_customers AS (
    SELECT t_sk AS customer_sk, customer_id, customer_name, t_dob AS dob, gender, kyc_type,
        kyc_number, t_onboard_date AS onboard_date, status, loyalty_tier, city, state, country,
        email, replace(phone, '-', '') AS phone, last_updated_ts AS last_updated_ts_raw,
        CASE gdpr_opt_out WHEN 'Y' THEN true WHEN 'N' THEN false END AS gdpr_opt_out, batch_date,
        coalesce(batch_date, DATE '-infinity') AS load_day
    FROM customer_ranked
    WHERE defect IS NULL AND place = 1
),
customer_states AS (
    SELECT *, struct_pack(
        customer_name, dob, gender, kyc_type, kyc_number, onboard_date, status, loyalty_tier, city,
        state, country, email, phone, gdpr_opt_out
    ) AS tracked
    FROM kept_customers
),
customer_versions AS (
    SELECT *,
        coalesce(lead(valid_from) OVER by_load - 1, DATE '9999-12-31') AS valid_to,
        lead(valid_from) OVER by_load IS NULL AS is_current,
        row_number() OVER by_load AS version_no
    FROM (
        SELECT *, coalesce(batch_date, onboard_date) AS valid_from
        FROM customer_states
        QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY customer_id ORDER BY load_day)
    )
    WINDOW by_load AS (PARTITION BY customer_id ORDER BY load_day)
),
sales_read AS (
    SELECT *, coalesce(batch_date, DATE '-infinity') AS load_day,
        CASE WHEN sales_id SIMILAR TO '\d+' THEN TRY_CAST(sales_id AS BIGINT) END AS t_id,
        CASE WHEN transaction_ts NOT LIKE '0000%' THEN TRY_CAST(regexp_extract(
            transaction_ts,
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
            1
        ) AS TIMESTAMP) END AS t_ts,
        CASE WHEN quantity SIMILAR TO '-?\d+' THEN TRY_CAST(quantity AS INTEGER) END AS t_quantity,
        CASE WHEN gross_amount SIMILAR TO '-?\d+(\.\d+)?'
            THEN TRY_CAST(gross_amount AS DECIMAL(12, 2)) END AS t_gross,
        CASE WHEN discount_amount SIMILAR TO '-?\d+(\.\d+)?'
            THEN TRY_CAST(discount_amount AS DECIMAL(12, 2)) END AS t_discount,
        CASE WHEN tax_amount SIMILAR TO '\d+(\.\d+)?'
            THEN TRY_CAST(tax_amount AS DECIMAL(12, 2)) END AS t_tax,
        CASE WHEN net_amount SIMILAR TO '\d+(\.\d+)?'
            THEN TRY_CAST(net_amount AS DECIMAL(12, 2)) END AS t_net
    FROM sales_transaction
),
sales_judged AS (
    SELECT *,
        CASE
            WHEN tax_amount NOT SIMILAR TO '|\d+(\.\d+)?'
                OR net_amount NOT SIMILAR TO '|\d+(\.\d+)?' THEN
                if(batch_date IS NULL, 'invalid_tax_or_net_amount', 'invalid_numeric_or_date_field')
            WHEN batch_date IS NOT NULL AND (
                sales_id NOT SIMILAR TO '\d*' OR quantity NOT SIMILAR TO '\d*'
                OR gross_amount NOT SIMILAR TO '|\d+(\.\d+)?'
                OR discount_amount NOT SIMILAR TO '|\d+(\.\d+)?'
                OR transaction_ts NOT SIMILAR TO '(?s)|\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d.*'
            ) THEN 'invalid_numeric_or_date_field'
            WHEN '' IN (coalesce(sales_id, ''), coalesce(tax_amount, ''), coalesce(net_amount, ''))
                OR (batch_date IS NOT NULL AND '' IN (
                    coalesce(transaction_ts, ''), coalesce(quantity, ''),
                    coalesce(gross_amount, ''), coalesce(discount_amount, '')
                )) THEN 'missing_required_value'
            WHEN t_id IS NULL OR t_tax IS NULL OR t_net IS NULL
                OR (transaction_ts <> '' AND t_ts IS NULL)
                OR (quantity <> '' AND t_quantity IS NULL)
                OR (gross_amount <> '' AND t_gross IS NULL)
                OR (discount_amount <> '' AND t_discount IS NULL) THEN 'uncastable_value'
        END AS defect
    FROM sales_read
),
sales_ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY t_id, defect IS NULL
            ORDER BY load_day, sales_id, order_id, transaction_ts, sales_channel, customer_id,
                product_code, store_id, quantity, gross_amount, discount_amount, tax_amount,
                net_amount, payment_mode, order_status, return_reason
        ) AS place,
        load_day > min(load_day) OVER (PARTITION BY t_id, defect IS NULL) AS is_resent
    FROM sales_judged
),
valid_sales AS (
    SELECT t_id AS sales_id, order_id, t_ts AS transaction_ts, sales_channel, customer_id,
        product_code, store_id, t_quantity AS quantity, t_gross AS gross_amount,
        t_discount AS discount_amount, t_tax AS tax_amount, t_net AS net_amount, payment_mode,
        order_status, return_reason,
        if(
            if(return_reason <> '', order_status = 'DELIVERED',
                order_status IN ('RETURNED', 'CANCELLED')),
            'INCONSISTENT', 'OK'
        ) AS return_reason_dq_flag,
        batch_date, load_day, t_ts::DATE AS sale_date, place, is_resent
    FROM sales_ranked
    WHERE defect IS NULL
),
kept_sales AS (SELECT * EXCLUDE (place, is_resent) FROM valid_sales WHERE place = 1),
lines AS (SELECT * FROM kept_sales WHERE year(sale_date) BETWEEN 1970 AND 2035),
customer_matches AS (
    SELECT l.sales_id, v.*
    FROM lines l JOIN customer_versions v USING (customer_id)
    WHERE v.load_day <= l.load_day AND v.valid_from <= l.sale_date
    QUALIFY v.version_no = max(v.version_no) OVER (PARTITION BY l.sales_id)
),
product_matches AS (
    SELECT l.sales_id, v.*
    FROM lines l JOIN product_versions v USING (product_code)
    WHERE v.load_day <= l.load_day AND v.valid_from <= l.sale_date
    QUALIFY v.version_no = max(v.version_no) OVER (PARTITION BY l.sales_id)
),
store_matches AS (
    SELECT l.sales_id, s.*
    FROM lines l JOIN latest_stores s USING (store_id)
    WHERE s.first_load_day <= l.load_day
),
-- Each line with its matches as structs, whose fields are null without a match.
keyed_lines AS (
    SELECT l.*, customer, product, store
    FROM lines l
    LEFT JOIN customer_matches customer ON customer.sales_id = l.sales_id
    LEFT JOIN product_matches product ON product.sales_id = l.sales_id
    LEFT JOIN store_matches store ON store.sales_id = l.sales_id
),
row_fates AS (
    SELECT 'store_information' AS feed, batch_date, defect, place, false AS is_resent
    FROM store_ranked
    UNION ALL SELECT 'product_master', batch_date, defect, place, false FROM product_ranked
    UNION ALL
    SELECT 'customer_management_system', batch_date, defect, place, false FROM customer_ranked
    UNION ALL SELECT 'sales_transaction', batch_date, defect, place, is_resent FROM sales_ranked
),
loads AS (
    SELECT DISTINCT batch_date, coalesce(batch_date, DATE '-infinity') AS day FROM row_fates
),
load_counters AS (
    SELECT batch_date,
        (SELECT count(*) FROM kept_stores WHERE load_day = day) AS store_rows_upserted,
        (SELECT count(*) FROM kept_products WHERE load_day = day) AS product_rows_upserted,
        (SELECT count(*) FROM kept_customers WHERE load_day = day) AS customer_rows_upserted,
        (SELECT count(*) FROM kept_sales WHERE load_day = day) AS sales_rows_appended,
        (SELECT count(*) FROM customer_versions WHERE load_day = day AND version_no > 1)
            AS dim_customer_closed,
        (SELECT count(*) FROM customer_versions WHERE load_day = day) AS dim_customer_inserted,
        (SELECT count(*) FROM product_versions WHERE load_day = day AND version_no > 1)
            AS dim_product_closed,
        (SELECT count(*) FROM product_versions WHERE load_day = day) AS dim_product_inserted,
        (SELECT count(*) FROM lines WHERE load_day = day) AS fact_rows_appended
    FROM loads
),
raw_cells AS (
    SELECT 'store_information' AS feed, * FROM store_information
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
    UNION ALL SELECT 'product_master', * FROM product_master
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
    UNION ALL SELECT 'customer_management_system', * FROM customer_management_system
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
    UNION ALL SELECT 'sales_transaction', * FROM sales_transaction
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
),
feed_files AS (
    SELECT file_name, list(column_name) FILTER (column_name <> 'batch_date') AS expected
    FROM (
        SELECT 'store_information.csv' AS file_name, column_name FROM (DESCRIBE store_information)
        UNION ALL SELECT 'product_master.csv', column_name FROM (DESCRIBE product_master)
        UNION ALL SELECT 'customer_management_system.csv', column_name
        FROM (DESCRIBE customer_management_system)
        UNION ALL SELECT 'sales_transaction.csv', column_name FROM (DESCRIBE sales_transaction)
    )
    GROUP BY file_name
),
-- Headers and records as lists of fields; null where the text is empty or broken.
csv_rows AS (
    SELECT file_id, is_header,
        CASE WHEN text <> '' AND (text || ',') SIMILAR TO '(("([^"]|"")*"|[^",][^,]*|),)*' THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS fields,
        text
    FROM (
        SELECT file_id, true AS is_header, regexp_replace(header_text, '^\x{FEFF}', '') AS text
        FROM incoming_files
        UNION ALL SELECT file_id, false, record_text FROM incoming_records WHERE record_text <> ''
    )
),
judged_files AS (
    SELECT f.*, expected, header.fields AS names,
        CASE WHEN folder SIMILAR TO '\d{4}-\d{2}-\d{2}' AND folder NOT LIKE '0000%'
            THEN TRY_CAST(folder AS DATE) END AS batch_date,
        CASE
            WHEN batch_date IS NULL THEN 'bad_folder'
            WHEN expected IS NULL THEN 'unknown_file'
            WHEN header.fields IS NULL THEN 'unreadable'
            WHEN list_sort(header.fields) <> list_sort(expected) THEN 'column_mismatch'
            WHEN EXISTS (
                SELECT 1 FROM csv_rows r
                WHERE r.file_id = f.file_id
                    AND (r.fields IS NULL OR len(r.fields) > len(header.fields))
            ) THEN 'load_failed'
        END AS reason
    FROM incoming_files f
    LEFT JOIN feed_files USING (file_name)
    JOIN csv_rows header ON header.file_id = f.file_id AND header.is_header
    WHERE file_name LIKE '%.csv'
)
