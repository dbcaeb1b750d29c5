-- The calendar, one row per day.
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, day(day)::INT AS day_num,
       month(day)::INT AS month_num, monthname(day) AS month_name, quarter(day)::INT AS quarter,
       year(day)::INT AS year, (isodow(day) >= 6)::VARCHAR AS is_weekend,
       ['Winter', 'Spring', 'Summer', 'Autumn', 'Winter'][month(day) // 3 + 1] AS season
FROM generate_series(DATE '2026-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
