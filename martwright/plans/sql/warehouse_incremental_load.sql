-- A full rebuild over all rows, whose members then get back the keys of the first load.
WITH given AS MATERIALIZED (SELECT table_name, id, member_key AS given_key FROM dimension_member),
rebuilt AS (
    WITH late AS (SELECT *, line_no::HUGEINT + (1::HUGEINT << 64) AS later FROM late_rows),
    market_orders AS (
        FROM main.market_orders UNION ALL BY NAME
        SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
               order_delivered_carrier_date, order_delivered_customer_date,
               order_estimated_delivery_date
        FROM late WHERE source_name = 'market_orders'
    ),
    order_items AS (
        FROM main.order_items UNION ALL BY NAME
        SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
               freight_value
        FROM late WHERE source_name = 'order_items'
    ),
    order_payments AS (
        FROM main.order_payments UNION ALL BY NAME
        SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
        FROM late WHERE source_name = 'order_payments'
    ),
    order_reviews AS (
        FROM main.order_reviews UNION ALL BY NAME
        SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
               review_creation_date, review_answer_timestamp
        FROM late WHERE source_name = 'order_reviews'
    ),
    customers AS (
        FROM main.customers UNION ALL BY NAME
        SELECT later AS line_no, customer_id, customer_unique_id, customer_zip_code_prefix,
               customer_city, customer_state
        FROM late WHERE source_name = 'customers'
    ),
    products AS (
        FROM main.products UNION ALL BY NAME
        SELECT later AS line_no, product_id, product_category_name, product_name_lenght,
               product_description_lenght, product_photos_qty, product_weight_g, product_length_cm,
               product_height_cm, product_width_cm
        FROM late WHERE source_name = 'products'
    ),
    sellers AS (
        FROM main.sellers UNION ALL BY NAME
        SELECT later AS line_no, seller_id, seller_zip_code_prefix, seller_city, seller_state
        FROM late WHERE source_name = 'sellers'
    ),
    marketing_leads AS (
        FROM main.marketing_leads UNION ALL BY NAME
        SELECT mql_id, first_contact_date, landing_page_id, origin
        FROM late WHERE source_name = 'marketing_leads'
    ),
    closed_deals AS (
        FROM main.closed_deals UNION ALL BY NAME
        SELECT mql_id, seller_id, sdr_id, sr_id, won_date, business_segment, lead_type,
               lead_behaviour_profile, declared_monthly_revenue, declared_product_catalog_size,
               average_stock, has_company, has_gtin
        FROM late WHERE source_name = 'closed_deals'
    ),
    category_translations AS (
        FROM main.category_translations UNION ALL BY NAME
        SELECT later AS line_no, product_category_name, product_category_name_english
        FROM late WHERE source_name = 'category_translations'
    )
    FROM (
        -- include shared_relations
        , late_label AS (
            SELECT line_no, source_name, column_name, label
            FROM (
                FROM late UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
                    product_category_name, payment_type, order_status, origin, business_segment,
                    lead_type, lead_behaviour_profile
                ))
            ) LEFT JOIN cleaned USING (raw)
        ),
        sighting(table_name, id, line_no) AS (
            SELECT 'dim_customer', [customer_id], line_no FROM late WHERE source_name = 'customers'
            UNION ALL
            SELECT 'dim_product', [product_id], line_no FROM late WHERE source_name = 'products'
            UNION ALL
            SELECT 'dim_seller', [seller_id], line_no FROM late
            WHERE source_name = 'sellers' OR source_name = 'closed_deals' AND seller_id IS NOT NULL
            UNION ALL
            SELECT 'dim_sales_team', [ifnull(sdr_id, 'unknown'), ifnull(sr_id, 'unknown')], line_no
            FROM late WHERE source_name = 'closed_deals'
            UNION ALL
            SELECT table_name, [coalesce(label, fallback)], line_no
            FROM late_label JOIN (
                VALUES ('dim_product_category', 'products', 'product_category_name', NULL),
                       ('dim_payment_type', 'order_payments', 'payment_type', NULL),
                       ('dim_order_status', 'market_orders', 'order_status', NULL),
                       ('dim_lead_origin', 'marketing_leads', 'origin', 'unknown'),
                       ('dim_business_segment', 'closed_deals', 'business_segment', 'unknown'),
                       ('dim_lead_type', 'closed_deals', 'lead_type', 'unknown'),
                       ('dim_lead_profile', 'closed_deals', 'lead_behaviour_profile', 'unknown')
            ) fed(table_name, source_name, column_name, fallback) USING (source_name, column_name)
        ),
        holder AS (
            SELECT unnest(['dim_date', 'dim_customer', 'dim_seller', 'dim_product',
                           'dim_product_category', 'dim_payment_type', 'dim_order_status'])
                       AS table_name,
                   unnest([purchase_date_key, customer_key, seller_key, product_key, category_key,
                           payment_type_key, order_status_key]) AS member_key,
                   1 AS sold, allocated_payment_value, review_count
            FROM allocated_sale
            LEFT JOIN keyed_payment_type ON payment_type = payment_type_group
            LEFT JOIN keyed_status k ON k.order_status IS NOT DISTINCT FROM status
            UNION ALL BY NAME
            SELECT table_name, member_key, is_converted
            FROM (
                SELECT unnest(['dim_date', 'dim_seller', 'dim_lead_origin', 'dim_business_segment',
                               'dim_lead_type', 'dim_lead_profile', 'dim_sales_team'])
                           AS table_name,
                       unnest([[first_contact_date::DATE::VARCHAR], [seller_id], [origin],
                               [business_segment], [lead_type], [lead_behaviour_profile],
                               [sdr_id, sr_id]]) AS id,
                       is_converted
                FROM lead
            ) JOIN dimension_member USING (table_name, id)
            WHERE id[1] IS NOT NULL
        )
        SELECT table_name, id, member_key, detail, arrival, count(sold) AS sales_count,
               count(is_converted) AS leads_count, coalesce(sum(allocated_payment_value), 0) AS paid,
               coalesce(sum(review_count), 0)::BIGINT AS reviews,
               coalesce(sum(is_converted), 0)::BIGINT AS deals
        FROM dimension_member
        LEFT JOIN (SELECT table_name, id, min(line_no) AS arrival FROM sighting GROUP BY ALL)
            USING (table_name, id)
        LEFT JOIN holder USING (table_name, member_key)
        GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'etl_quality_report' AS table_name, [check_name] AS id, value AS detail FROM finding
    )
)
SELECT table_name,
       CASE WHEN table_name IN ('dim_date', 'etl_quality_report') THEN member_key
            ELSE row_number() OVER (PARTITION BY table_name ORDER BY given_key NULLS LAST, arrival)
       END AS member_key,
       id[1] AS member, detail, sales_count, leads_count, paid, reviews, deals
FROM rebuilt LEFT JOIN given USING (table_name, id)
