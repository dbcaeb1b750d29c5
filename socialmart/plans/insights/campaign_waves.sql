-- Each brand's runs of campaign posts with at most 14 days between them.
-- uses: current_posts
WITH posts AS (
    SELECT *, coalesce(posted_at > lag(posted_at) OVER campaign + INTERVAL 336 HOUR, true) AS opens
    FROM current_posts
    WHERE posted_at IS NOT NULL AND campaign_category <> 'Core Brand Campaign'
    WINDOW campaign AS (PARTITION BY page, campaign_category ORDER BY posted_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY page, campaign_category ORDER BY posted_at) AS wave
    FROM posts
)
SELECT page, campaign_category, wave::INT AS wave_no, min(posted_at) AS started_at,
       max(posted_at) AS ended_at, count(*) AS posts, count(DISTINCT platform)::INT AS platforms,
       coalesce(sum(likes), 0)::BIGINT AS total_likes
FROM numbered
GROUP BY ALL
