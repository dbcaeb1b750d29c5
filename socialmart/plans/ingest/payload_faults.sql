-- The landed items that are unreadable or incomplete.
-- uses: post_objects, comment_objects, post_keys
WITH judged AS (
    SELECT 'post_payloads' AS source, item_id, p.run_no,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN p.platform NOT IN ('Facebook', 'Instagram') THEN 'bad_platform'
                WHEN given['error'] IS NOT NULL THEN 'error_item'
                WHEN post_key = '' THEN 'no_key'
                WHEN given['id'] IS NULL AND (p.platform = 'Instagram' OR given['postId'] IS NULL)
                    THEN 'no_id'
                WHEN given['url'] IS NULL THEN 'no_url' END AS reason
    FROM post_payloads p LEFT JOIN post_objects USING (item_id) LEFT JOIN post_keys USING (item_id)
    UNION ALL
    SELECT 'comment_payloads', item_id, c.run_no,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN given['commentId'] IS NULL AND given['id'] IS NULL THEN 'no_id'
                WHEN given['text'] IS NULL THEN 'no_text'
                WHEN given['date'] IS NULL THEN 'no_date' END
    FROM comment_payloads c LEFT JOIN comment_objects USING (item_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
