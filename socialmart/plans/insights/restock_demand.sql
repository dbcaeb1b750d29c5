-- Each brand's five posts with the most people asking for a restock.
-- uses: current_posts, current_comments
WITH demand AS (
    SELECT platform, post_id,
           count(DISTINCT author_username)
               FILTER (customer_intent = 'Restock Request'
                       AND author_username NOT IN ('', 'unknown')) AS requesters,
           count(*) FILTER (customer_intent = 'Restock Request') AS requests,
           count(*) FILTER (customer_intent = 'Sales Inquiry') AS inquiries,
           max(commented_at) FILTER (customer_intent = 'Restock Request') AS last_request_at
    FROM current_comments
    GROUP BY ALL
)
SELECT page, (row_number() OVER brand)::INT AS place, platform, post_id, campaign_category,
       requesters, requests, inquiries, last_request_at
FROM demand JOIN current_posts USING (platform, post_id)
WHERE requests > 0
WINDOW brand AS (PARTITION BY page ORDER BY requesters DESC, requests DESC, platform, post_id)
QUALIFY place <= 5
