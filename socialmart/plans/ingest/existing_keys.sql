-- The post keys that the sheets hold for each page.
WITH keyed AS (
    SELECT platform, page, sheet_row,
           coalesce(nullif(post_id, ''), nullif(post_url, '')) AS post_key
    FROM fb_posts WHERE platform = 'Facebook'
    UNION ALL
    SELECT platform, page, sheet_row,
           coalesce(nullif(post_id, ''), nullif(short_code, ''), nullif(post_url, ''))
    FROM ig_posts WHERE platform = 'Instagram'
)
SELECT platform, page, post_key, min(sheet_row) AS first_row, count(*) AS row_count
FROM keyed
WHERE page IS NOT NULL AND post_key IS NOT NULL
GROUP BY ALL
