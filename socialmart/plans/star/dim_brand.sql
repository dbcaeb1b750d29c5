-- The brands that have posts, numbered by name.
SELECT (row_number() OVER (ORDER BY page))::INT AS brand_id, page AS brand_name
FROM (SELECT page FROM fb_posts UNION SELECT page FROM ig_posts)
WHERE page IS NOT NULL
