-- Relations that the statements have in common. DuckDB evaluates only those that a statement uses.
WITH spelling AS (
    SELECT 'order_status' AS column_name, order_status AS raw FROM market_orders
    UNION ALL SELECT 'payment_type', payment_type FROM order_payments
    UNION ALL SELECT 'product_category_name', product_category_name FROM products
    UNION ALL SELECT 'origin', origin FROM marketing_leads
    UNION ALL SELECT 'business_segment', business_segment FROM closed_deals
    UNION ALL SELECT 'lead_type', lead_type FROM closed_deals
    UNION ALL SELECT 'lead_behaviour_profile', lead_behaviour_profile FROM closed_deals
),
cleaned AS (
    SELECT raw, CASE WHEN bare NOT IN ('', 'nan', 'none') THEN bare END AS label
    FROM (
        SELECT raw,
               lower(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS bare
        FROM (
            SELECT raw FROM spelling
            UNION SELECT product_category_name_english FROM category_translations
        )
    )
),
first_customer AS (
    FROM customers QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
),
first_seller AS (
    FROM sellers QUALIFY line_no = min(line_no) OVER (PARTITION BY seller_id)
),
first_product AS (
    FROM products QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
),
first_translation AS (
    FROM category_translations
    QUALIFY line_no = min(line_no) OVER (PARTITION BY product_category_name)
),
observed_day AS (
    SELECT DISTINCT moment::DATE AS full_date
    FROM (
        SELECT unnest([
            order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date
        ]) AS moment FROM market_orders
        UNION ALL SELECT shipping_limit_date FROM order_items
        UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM order_reviews
        UNION ALL SELECT first_contact_date FROM marketing_leads
        UNION ALL SELECT won_date FROM closed_deals
    )
    WHERE moment IS NOT NULL
),
keyed_customer AS (
    SELECT row_number() OVER (ORDER BY line_no) AS customer_key, * EXCLUDE (line_no)
    FROM first_customer
),
keyed_seller AS (
    SELECT row_number() OVER (ORDER BY line_no NULLS LAST, seller_id) AS seller_key,
           * EXCLUDE (line_no)
    FROM (
        FROM first_seller
        UNION ALL BY NAME
        SELECT DISTINCT seller_id FROM closed_deals ANTI JOIN sellers USING (seller_id)
        WHERE seller_id IS NOT NULL
    )
),
keyed_category AS (
    SELECT row_number() OVER (ORDER BY own.label NULLS LAST) AS category_key,
           own.label AS product_category_name,
           CASE WHEN own.label IS NOT NULL THEN coalesce(min(english.label), own.label) END
               AS product_category_name_english
    FROM products p
    LEFT JOIN first_translation t USING (product_category_name)
    LEFT JOIN cleaned own ON own.raw = p.product_category_name
    LEFT JOIN cleaned english ON english.raw = t.product_category_name_english
    GROUP BY own.label
),
keyed_product AS (
    SELECT row_number() OVER (ORDER BY line_no) AS product_key, p.*, k.category_key,
           k.product_category_name_english
    FROM first_product p
    LEFT JOIN cleaned ON raw = p.product_category_name
    LEFT JOIN keyed_category k ON label IS NOT DISTINCT FROM k.product_category_name
),
keyed_payment_type AS (
    SELECT row_number() OVER (ORDER BY label NULLS LAST) AS payment_type_key, label AS payment_type
    FROM (
        SELECT label FROM order_payments LEFT JOIN cleaned ON raw = payment_type
        UNION VALUES ('mixed'), ('unknown')
    )
),
keyed_status AS (
    SELECT row_number() OVER (ORDER BY label NULLS LAST) AS order_status_key, label AS order_status
    FROM market_orders LEFT JOIN cleaned ON raw = order_status
    GROUP BY label
),
keyed_label AS (
    SELECT column_name, label,
           row_number() OVER (PARTITION BY column_name ORDER BY label) AS label_key
    FROM (
        SELECT DISTINCT column_name, coalesce(label, 'unknown') AS label
        FROM spelling LEFT JOIN cleaned USING (raw)
    )
),
keyed_team AS (
    SELECT row_number() OVER (ORDER BY sdr_id, sr_id) AS sales_team_key, *
    FROM (
        SELECT DISTINCT coalesce(sdr_id, 'unknown') AS sdr_id, coalesce(sr_id, 'unknown') AS sr_id
        FROM closed_deals
    )
),
dimension_member(table_name, member_key, id, detail) AS (
    SELECT 'dim_customer', customer_key, [customer_id], customer_state FROM keyed_customer
    UNION ALL SELECT 'dim_seller', seller_key, [seller_id], seller_state FROM keyed_seller
    UNION ALL SELECT 'dim_product', product_key, [product_id], NULL FROM keyed_product
    UNION ALL SELECT 'dim_sales_team', sales_team_key, [sdr_id, sr_id], sr_id FROM keyed_team
    UNION ALL SELECT 'dim_date', strftime(full_date, '%Y%m%d')::INT, [full_date::VARCHAR], NULL
    FROM observed_day
    UNION ALL SELECT 'dim_product_category', category_key, [product_category_name],
                     product_category_name_english
    FROM keyed_category
    UNION ALL SELECT 'dim_payment_type', payment_type_key, [payment_type], payment_type
    FROM keyed_payment_type
    UNION ALL SELECT 'dim_order_status', order_status_key, [order_status], order_status
    FROM keyed_status
    UNION ALL SELECT dimension, label_key, [label], label
    FROM keyed_label
    JOIN (
        VALUES ('dim_lead_origin', 'origin'), ('dim_business_segment', 'business_segment'),
               ('dim_lead_type', 'lead_type'), ('dim_lead_profile', 'lead_behaviour_profile')
    ) named(dimension, column_name) USING (column_name)
),
paid AS (
    SELECT order_id,
           coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS payment_value_total,
           max(payment_installments) AS payment_installments_max,
           count(DISTINCT kind) AS payment_method_count,
           count(payment_sequential) AS payment_records_count,
           first(kind ORDER BY payment_value DESC NULLS LAST, payment_sequential NULLS LAST, kind)
               AS main_payment_type,
           if(count(DISTINCT kind) > 1, 'mixed', min(kind)) AS payment_type_group
    FROM (
        SELECT *, coalesce(label, 'unknown') AS kind
        FROM order_payments LEFT JOIN cleaned ON raw = payment_type
    )
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
reviewed AS (
    SELECT order_id, avg(review_score) AS review_score_avg, min(review_score) AS review_score_min,
           max(review_score) AS review_score_max, count(review_id) AS review_count
    FROM order_reviews
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
order_row AS (
    SELECT o.*, label AS status, c.customer_key, c.customer_unique_id, c.customer_state,
           coalesce(c.customer_state, 'unknown') AS state,
           order_purchase_timestamp AS bought_at,
           strftime(bought_at, '%Y%m%d')::INT AS purchase_date_key,
           epoch(order_delivered_customer_date - bought_at) / 86400 AS delivery_delay_days,
           epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400
               AS delivery_difference_days,
           (delivery_difference_days > 0)::INT AS is_late_delivery,
           epoch(order_approved_at - bought_at) / 3600 AS approval_delay_hours
    FROM market_orders o
    LEFT JOIN cleaned ON raw = order_status
    LEFT JOIN keyed_customer c USING (customer_id)
),
sale AS (
    SELECT i.*, o.* EXCLUDE (order_id), paid.* EXCLUDE (order_id), reviewed.* EXCLUDE (order_id),
           s.seller_key, s.seller_state, p.product_key, p.category_key,
           coalesce(s.seller_id, 'unknown') AS known_seller,
           coalesce(p.product_category_name_english, 'unknown') AS category,
           coalesce(price, 0)::DECIMAL(19, 2) + coalesce(freight_value, 0) AS amount
    FROM order_items i
    JOIN order_row o ON o.order_id = i.order_id
    LEFT JOIN paid ON paid.order_id = i.order_id
    LEFT JOIN reviewed ON reviewed.order_id = i.order_id
    LEFT JOIN keyed_seller s ON s.seller_id = i.seller_id
    LEFT JOIN keyed_product p ON p.product_id = i.product_id
),
allocated_sale AS (
    SELECT *, amount::DECIMAL(19, 2) AS item_total_value,
           CASE WHEN sum(amount) OVER same_order > 0
               THEN payment_value_total::DOUBLE * amount / sum(amount) OVER same_order
           END AS allocated_payment_value
    FROM sale
    WINDOW same_order AS (PARTITION BY order_id)
),
lead AS (
    SELECT l.mql_id, first_contact_date, seller_id, won_date, declared_monthly_revenue,
           declared_product_catalog_size, average_stock, has_company, has_gtin,
           (d.mql_id IS NOT NULL)::INT AS is_converted,
           epoch(won_date - first_contact_date) / 86400 AS conversion_delay_days,
           coalesce(o.label, 'unknown') AS origin,
           coalesce(s.label, 'unknown') AS business_segment,
           coalesce(t.label, 'unknown') AS lead_type,
           coalesce(p.label, 'unknown') AS lead_behaviour_profile,
           coalesce(sdr_id, 'unknown') AS sdr_id,
           coalesce(sr_id, 'unknown') AS sr_id
    FROM marketing_leads l
    LEFT JOIN closed_deals d ON d.mql_id = l.mql_id
    LEFT JOIN cleaned o ON o.raw = l.origin
    LEFT JOIN cleaned s ON s.raw = d.business_segment
    LEFT JOIN cleaned t ON t.raw = d.lead_type
    LEFT JOIN cleaned p ON p.raw = d.lead_behaviour_profile
),
basket_line AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
offence(area, check_name, id) AS (
    SELECT 'relationships', 'orders_without_items', a.order_id FROM market_orders a
    ANTI JOIN order_items b ON a.order_id IS NOT DISTINCT FROM b.order_id
    UNION ALL
    SELECT 'relationships', 'orders_without_payments', a.order_id FROM market_orders a
    ANTI JOIN order_payments b ON a.order_id IS NOT DISTINCT FROM b.order_id
    UNION ALL
    SELECT 'relationships', 'orders_without_reviews', a.order_id FROM market_orders a
    ANTI JOIN order_reviews b ON a.order_id IS NOT DISTINCT FROM b.order_id
    UNION ALL
    SELECT 'relationships', 'items_without_order', a.order_id FROM order_items a
    ANTI JOIN market_orders b ON a.order_id IS NOT DISTINCT FROM b.order_id
    UNION ALL
    SELECT 'relationships', 'deals_without_mql', a.mql_id FROM closed_deals a
    ANTI JOIN marketing_leads b ON a.mql_id IS NOT DISTINCT FROM b.mql_id
    UNION ALL
    SELECT 'relationships', 'closed_deal_sellers_not_in_marketplace_sellers', a.seller_id
    FROM closed_deals a ANTI JOIN sellers b ON a.seller_id IS NOT DISTINCT FROM b.seller_id
    UNION ALL
    SELECT 'duplicates', 'duplicated_order_ids', order_id FROM market_orders
    QUALIFY row_number() OVER (PARTITION BY order_id) > 1
    UNION ALL
    SELECT 'duplicates', 'duplicated_customer_ids', customer_id FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id) > 1
    UNION ALL
    SELECT 'duplicates', 'duplicated_seller_ids', seller_id FROM sellers
    QUALIFY row_number() OVER (PARTITION BY seller_id) > 1
    UNION ALL
    SELECT 'duplicates', 'duplicated_mql_ids', mql_id FROM marketing_leads
    QUALIFY row_number() OVER (PARTITION BY mql_id) > 1
),
id_finding AS (
    SELECT listed.area, check_name, count(offence.area) AS value
    FROM (
        SELECT 'relationships' AS area, unnest([
            'orders_without_items', 'orders_without_payments', 'orders_without_reviews',
            'items_without_order', 'deals_without_mql',
            'closed_deal_sellers_not_in_marketplace_sellers'
        ]) AS check_name
        UNION ALL SELECT 'duplicates', unnest([
            'duplicated_order_ids', 'duplicated_customer_ids', 'duplicated_seller_ids',
            'duplicated_mql_ids'
        ])
    ) listed
    LEFT JOIN offence USING (check_name)
    GROUP BY ALL
),
source_finding(area, check_name, value) AS (
    SELECT 'raw_rows', 'orders', count(*)::VARCHAR FROM market_orders
    UNION ALL SELECT 'raw_rows', 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'raw_rows', 'payments', count(*) FROM order_payments
    UNION ALL SELECT 'raw_rows', 'reviews', count(*) FROM order_reviews
    UNION ALL SELECT 'raw_rows', 'customers', count(*) FROM customers
    UNION ALL SELECT 'raw_rows', 'products', count(*) FROM products
    UNION ALL SELECT 'raw_rows', 'sellers', count(*) FROM sellers
    UNION ALL SELECT 'raw_rows', 'mql', count(*) FROM marketing_leads
    UNION ALL SELECT 'raw_rows', 'closed_deals', count(*) FROM closed_deals
    UNION ALL SELECT 'raw_rows', 'categories', count(*) FROM category_translations
    UNION ALL
    SELECT 'source_notes', 'product_category_name_translation',
           if(count(*) > 0, 'available', 'missing_optional_using_original_category_names')
    FROM category_translations
),
model_finding(area, check_name, value) AS (
    SELECT 'dimension_rows', 'dim_date', count(*) FROM observed_day
    UNION ALL SELECT 'dimension_rows', 'dim_customer', count(*) FROM keyed_customer
    UNION ALL SELECT 'dimension_rows', 'dim_seller', count(*) FROM keyed_seller
    UNION ALL SELECT 'dimension_rows', 'dim_product_category', count(*) FROM keyed_category
    UNION ALL SELECT 'dimension_rows', 'dim_product', count(*) FROM keyed_product
    UNION ALL SELECT 'dimension_rows', 'dim_payment_type', count(*) FROM keyed_payment_type
    UNION ALL SELECT 'dimension_rows', 'dim_order_status', count(*) FROM keyed_status
    UNION ALL SELECT 'dimension_rows', 'dim_sales_team', count(*) FROM keyed_team
    UNION ALL SELECT 'dimension_rows', 'dim_lead_origin', count(*) FROM keyed_label
    WHERE column_name = 'origin'
    UNION ALL SELECT 'dimension_rows', 'dim_business_segment', count(*) FROM keyed_label
    WHERE column_name = 'business_segment'
    UNION ALL SELECT 'dimension_rows', 'dim_lead_type', count(*) FROM keyed_label
    WHERE column_name = 'lead_type'
    UNION ALL SELECT 'dimension_rows', 'dim_lead_profile', count(*) FROM keyed_label
    WHERE column_name = 'lead_behaviour_profile'
    UNION ALL SELECT 'fact_rows', 'fact_order_performance', count(*) FROM sale
    UNION ALL SELECT 'fact_rows', 'fact_lead_conversion', count(*) FROM lead
),
missing_finding(area, check_name, value) AS (
    SELECT 'missing', 'orders_missing_delivered_customer_date', count(*) FROM market_orders
    WHERE order_delivered_customer_date IS NULL
    UNION ALL SELECT 'missing', 'products_missing_category', count(*) FROM products
    WHERE product_category_name IS NULL
    UNION ALL SELECT 'missing', 'reviews_missing_score', count(*) FROM order_reviews
    WHERE review_score IS NULL
    UNION ALL SELECT 'missing', 'closed_deals_missing_declared_revenue', count(*) FROM closed_deals
    WHERE declared_monthly_revenue IS NULL
),
finding AS (
    FROM source_finding
    UNION ALL FROM model_finding
    UNION ALL FROM id_finding
    UNION ALL FROM missing_finding
)
