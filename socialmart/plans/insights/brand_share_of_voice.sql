-- Each brand's monthly share of a platform's engagement.
-- uses: current_posts
WITH months AS (
    SELECT platform, date_key // 100 AS month_key, page, count(*) AS posts,
           sum(ifnull(likes, 0) + ifnull(shares, 0) + ifnull(comments_count, 0))::BIGINT
               AS engagement
    FROM current_posts WHERE date_key IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.engagement / nullif(sum(m.engagement) OVER market, 0) AS voice_share,
       (rank() OVER (market ORDER BY m.engagement DESC))::INT AS voice_rank,
       m.engagement - earlier.engagement AS engagement_change
FROM months m
LEFT JOIN months earlier
    ON earlier.platform = m.platform AND earlier.page = m.page
   AND earlier.month_key = m.month_key - if(m.month_key % 100 = 1, 89, 1)
WINDOW market AS (PARTITION BY m.platform, m.month_key)
