WITH
-- uses: _star
SELECT date_key, full_date,
    year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month,
    day(full_date)::INTEGER AS day,
    weekofyear(full_date)::INTEGER AS week_of_year,
    dayofweek(full_date)::INTEGER AS day_of_week,
    rpad(dayname(full_date), 9, ' ') AS day_name,
    rpad(monthname(full_date), 9, ' ') AS month_name,
    coalesce(dayofweek(full_date) IN (0, 6), false) AS is_weekend
FROM dim_dates
