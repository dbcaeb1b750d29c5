-- How often and how fast brands reply after complaints and sales inquiries.
-- uses: current_comments
WITH waits AS (
    SELECT platform, page, customer_intent, (
        SELECT epoch(min(reply.commented_at)) - epoch(request.commented_at)
        FROM current_comments reply
        WHERE reply.customer_intent = 'Brand Reply' AND reply.platform = request.platform
          AND reply.post_id = request.post_id AND reply.commented_at >= request.commented_at
    ) AS wait
    FROM current_comments request
    WHERE customer_intent IN ('Customer Complaint', 'Sales Inquiry')
      AND post_id IS NOT NULL AND commented_at IS NOT NULL
)
SELECT platform, page, customer_intent, count(*) AS requests, count(wait) AS answered,
       count(*) FILTER (wait <= 86400) AS within_day, median(wait) AS median_wait_seconds
FROM waits
GROUP BY ALL
