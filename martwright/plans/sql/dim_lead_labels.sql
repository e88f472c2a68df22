SELECT dimension, label_key, label
FROM keyed_label
JOIN (
    VALUES ('dim_lead_origin', 'origin'), ('dim_business_segment', 'business_segment'),
           ('dim_lead_type', 'lead_type'), ('dim_lead_profile', 'lead_behaviour_profile')
) named(dimension, column_name) USING (column_name)
