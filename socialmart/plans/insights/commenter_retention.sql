-- Monthly cohorts of each brand's commenters, and how many return in later months.
-- uses: current_comments
WITH visits AS (
    SELECT DISTINCT platform, page, author_username, date_trunc('month', commented_at) AS month,
           min(month) OVER (PARTITION BY platform, page, author_username) AS first_month
    FROM current_comments
    WHERE commented_at IS NOT NULL AND customer_intent <> 'Brand Reply'
      AND author_username NOT IN ('', 'unknown')
),
cohorts AS (
    SELECT platform, page, first_month, count(DISTINCT author_username) AS cohort_size
    FROM visits
    GROUP BY ALL
)
SELECT platform, page, strftime(first_month, '%Y%m')::INT AS cohort_month,
       date_diff('month', first_month, month)::INT AS months_later, cohort_size,
       count(*) AS active_authors, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (platform, page, first_month)
GROUP BY platform, page, first_month, month, cohort_size
