-- Rows per rule set, sheet, page and topic.
WITH texts AS (
    SELECT 'fb_posts' AS sheet, page, post_text AS text FROM fb_posts
    UNION ALL SELECT 'ig_posts', page, concat(caption, ' ', hashtags) FROM ig_posts
    UNION ALL SELECT 'fb_comments', page, comment_text FROM fb_comments
    UNION ALL SELECT 'ig_comments', page, comment_text FROM ig_comments
),
trials AS (
    SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM topic_rules)) AS rule_set FROM texts
),
verdicts AS (
    SELECT rule_set, sheet, coalesce(page, '') AS page, coalesce((
        SELECT first(topic ORDER BY priority, rule_id)
        FROM topic_rules r
        WHERE r.rule_set = trials.rule_set AND keyword <> ''
          AND contains(upper(text), upper(keyword))), 'Other') AS topic
    FROM trials
)
SELECT *, count(*) AS row_count FROM verdicts GROUP BY ALL
