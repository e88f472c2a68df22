SELECT mql_id, strftime(first_contact_date, '%Y%m%d')::INT AS first_contact_date_key,
       strftime(won_date, '%Y%m%d')::INT AS won_date_key, is_converted, conversion_delay_days
FROM lead
