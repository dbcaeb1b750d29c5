-- The hits of each of the star's intent keywords.
-- uses: comment_texts, intent_star
WITH rules(label, words) AS (VALUES
    ('Brand Reply', ['THANK YOU FOR REACHING', 'INBOX US']),
    ('Customer Complaint', ['FRAUD', 'WORST', 'SCAM', 'LATE', 'DELIVERY', 'SHIPMENT', 'REFUND']),
    ('Sales Inquiry', ['PRICE', 'HOW MUCH', 'ORDER', 'LINK', 'DM']),
    ('Restock Request', ['RESTOCK', 'SOLD OUT', 'AVAILABLE']),
    ('Positive Engagement', ['BEAUTIFUL', 'LOVE', 'NICE'])
),
keywords AS (SELECT label, unnest(words) AS keyword FROM rules),
matches AS (
    SELECT *, count(*) OVER (PARTITION BY platform, sheet_row) AS keywords_in_row
    FROM keywords
    LEFT JOIN (comment_texts JOIN intent_star USING (platform, sheet_row))
        ON contains(text, keyword)
)
SELECT keyword, label AS customer_intent, count(text) AS hits,
       count(text) FILTER (regexp_matches(text, '(^|[^A-Z0-9])' || keyword || '($|[^A-Z0-9])'))
           AS whole_word_hits,
       count(text) FILTER (matches.customer_intent <> label) AS overridden,
       count(text) FILTER (keywords_in_row = 1) AS sole_hits
FROM matches
GROUP BY keyword, label
