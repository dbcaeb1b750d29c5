-- The calendar, widened to every dated post and comment, with each day's rows.
-- uses: fact_posts, dim_comments
WITH ends AS (
    SELECT strptime(printf('%08d', date_key), '%Y%m%d') AS day
    FROM (SELECT date_key FROM fact_posts UNION SELECT date_key FROM dim_comments
          UNION VALUES (20260101), (20301231))
),
days AS (
    SELECT day, strftime(day, '%Y%m%d')::INT AS date_key
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM ends)
)
SELECT date_key, day::DATE AS full_date, day(day)::INT AS day_num, month(day)::INT AS month_num,
       monthname(day) AS month_name, quarter(day)::INT AS quarter, year(day)::INT AS year,
       (isodow(day) >= 6)::VARCHAR AS is_weekend,
       ['Winter', 'Spring', 'Summer', 'Autumn', 'Winter'][month(day) // 3 + 1] AS season,
       date_key NOT BETWEEN 20260101 AND 20301231 AS added,
       (SELECT count(*) FROM fact_posts p WHERE p.date_key = days.date_key) AS post_rows,
       (SELECT count(*) FROM dim_comments c WHERE c.date_key = days.date_key) AS comment_rows
FROM days
