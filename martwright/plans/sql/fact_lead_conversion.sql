-- Without lead_key, whose numbers may fall on the rows in any order.
SELECT mql_id, seller_key, o.label_key AS origin_key, s.label_key AS business_segment_key,
       t.label_key AS lead_type_key, p.label_key AS lead_profile_key, sales_team_key,
       strftime(first_contact_date, '%Y%m%d')::INT AS first_contact_date_key,
       strftime(won_date, '%Y%m%d')::INT AS won_date_key,
       is_converted, conversion_delay_days, declared_monthly_revenue,
       declared_product_catalog_size, average_stock, has_company, has_gtin
FROM lead
LEFT JOIN keyed_seller USING (seller_id)
LEFT JOIN keyed_team USING (sdr_id, sr_id)
LEFT JOIN keyed_label o ON o.column_name = 'origin' AND o.label = origin
LEFT JOIN keyed_label s ON s.column_name = 'business_segment' AND s.label = business_segment
LEFT JOIN keyed_label t ON t.column_name = 'lead_type' AND t.label = lead_type
LEFT JOIN keyed_label p
    ON p.column_name = 'lead_behaviour_profile' AND p.label = lead_behaviour_profile
