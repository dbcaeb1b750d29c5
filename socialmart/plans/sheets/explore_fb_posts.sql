-- The Facebook posts, typed, with their post type and exploration campaign.
-- uses: typed_posts
SELECT s.sheet_row, s.platform, s.page, post_url, t.post_id, t.posted_at, post_text, t.likes,
       t.shares, t.comments_count, t.scraped_at,
       CASE WHEN post_url ILIKE '%post%' THEN 'post'
            WHEN post_url ILIKE '%reel%' THEN 'reel' END AS post_type,
       CASE WHEN regexp_matches(text, 'SALE|% OFF|REDUCTION|CLEARANCE') THEN 'Promotional Sale'
            WHEN regexp_matches(text, 'EID') THEN 'Eid Collection'
            WHEN regexp_matches(text, 'RAMADAN|RAMAZAN') THEN 'Ramadan Edit'
            WHEN regexp_matches(text, 'SUMMER|LAWN') THEN 'Summer Lawn'
            WHEN regexp_matches(text, 'SPRING') THEN 'Spring Collection'
            WHEN regexp_matches(text, 'WINTER|KHADDAR|VELVET|LINEN') THEN 'Winter Collection'
            WHEN regexp_matches(text, 'PRET|READY TO WEAR|FUSION') THEN 'Ready to Wear / Pret'
            WHEN regexp_matches(text, 'UNSTITCHED') THEN 'Unstitched Collection'
            ELSE 'Core Collection / Brand Campaign' END AS campaign_category
FROM (SELECT *, upper(post_text) AS text FROM fb_posts) s
JOIN typed_posts t ON t.platform = 'Facebook' AND t.sheet_row = s.sheet_row
