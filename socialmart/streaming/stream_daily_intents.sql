-- Daily counts of intents once every row has arrived.
-- uses: labelled_comments
SELECT page, commented_at::DATE AS comment_day, customer_intent,
       count(DISTINCT (platform, comment_id)) AS comments
FROM labelled_comments
WHERE page IS NOT NULL AND commented_at IS NOT NULL AND comment_id <> '' AND comment_text <> ''
GROUP BY ALL
