SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, day(full_date)::INT AS day,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       weekofyear(full_date)::INT AS week_of_year
FROM observed_day
