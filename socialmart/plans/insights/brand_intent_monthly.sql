-- Each brand's monthly mix of comment intents.
-- uses: current_comments
SELECT page, strftime(commented_at, '%Y%m')::INT AS month_key, count(*) AS comments,
       count(*) FILTER (customer_intent = 'Brand Reply') AS brand_replies,
       count(*) FILTER (customer_intent = 'Customer Complaint') AS complaints,
       count(*) FILTER (customer_intent = 'Sales Inquiry') AS sales_inquiries,
       count(*) FILTER (customer_intent = 'Restock Request') AS restock_requests,
       count(*) FILTER (customer_intent = 'Positive Engagement') AS positive,
       count(*) FILTER (customer_intent = 'General Comment') AS general,
       complaints / nullif(comments - brand_replies, 0) AS complaint_rate
FROM current_comments
WHERE commented_at IS NOT NULL
GROUP BY page, month_key
