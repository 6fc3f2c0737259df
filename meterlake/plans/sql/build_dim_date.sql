SELECT DISTINCT
    date_id,
    pickup_date AS date_day,
    year(pickup)::INT AS year,
    month(pickup)::INT AS month,
    day(pickup)::INT AS day,
    pickup_year_month AS year_month,
    dayname(pickup) AS day_of_week,
    dayname(pickup) IN ('Saturday', 'Sunday') AS is_weekend
FROM trips
