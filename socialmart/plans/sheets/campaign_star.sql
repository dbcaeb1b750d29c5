-- Each post row's campaign by the star's keywords.
WITH texts AS (
    SELECT 'Facebook' AS platform, sheet_row, upper(post_text) AS text FROM fb_posts
    UNION ALL
    SELECT 'Instagram', sheet_row, upper(concat(caption, ' ', hashtags)) FROM ig_posts
)
SELECT platform, sheet_row,
       CASE WHEN regexp_matches(text, 'SALE|% OFF') THEN 'Promotional Sale'
            WHEN regexp_matches(text, 'EID') THEN 'Eid Collection'
            WHEN regexp_matches(text, 'RAMADAN|RAMAZAN') THEN 'Ramadan Edit'
            WHEN regexp_matches(text, 'SUMMER|LAWN') THEN 'Summer Lawn'
            WHEN regexp_matches(text, 'WINTER|KHADDAR') THEN 'Winter Collection'
            WHEN regexp_matches(text, 'PRET|READY TO WEAR') THEN 'Ready to Wear'
            WHEN regexp_matches(text, 'UNSTITCHED') THEN 'Unstitched Collection'
            ELSE 'Core Brand Campaign' END AS campaign_category
FROM texts
