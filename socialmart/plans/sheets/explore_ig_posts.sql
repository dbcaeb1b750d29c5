-- The Instagram posts, typed, with their exploration campaign.
-- uses: typed_posts
SELECT s.sheet_row, s.platform, s.page, t.post_id, post_url, short_code, media_type, caption,
       hashtags, mentions, t.posted_at, t.likes, t.comments_count, owner_name, owner_username,
       try_cast(regexp_extract(owner_id, '^\d+$') AS BIGINT) AS owner_id,
       try_cast(floor(image_count) AS BIGINT) AS image_count,
       first_image_url, comments_disabled,
       try_cast(floor(child_posts_count) AS BIGINT) AS child_posts_count,
       first_comment, t.scraped_at, text AS combined_text,
       CASE WHEN regexp_matches(text, 'SALE|% OFF|REDUCTION|CLEARANCE') THEN 'Promotional Sale'
            WHEN regexp_matches(text, 'EID') THEN 'Eid Collection'
            WHEN regexp_matches(text, 'RAMADAN|RAMAZAN|IFTAR|IFTAARI') THEN 'Ramadan Edit'
            WHEN regexp_matches(text, 'SUMMER|LAWN|SPRING|SS''26|SS’26')
                THEN 'Spring/Summer Collection'
            WHEN regexp_matches(text, 'WINTER|KHADDAR|VELVET|LINEN') THEN 'Winter Collection'
            WHEN regexp_matches(text, 'FORMAL|KHAAS|CHIFFON') THEN 'Formals / Luxury'
            WHEN regexp_matches(text, 'PRET|READY TO WEAR|FUSION') THEN 'Ready to Wear / Pret'
            WHEN regexp_matches(text, 'UNSTITCHED|CHIKANKARI') THEN 'Unstitched Collection'
            ELSE 'Core Collection / Brand Campaign' END AS campaign_category
FROM (SELECT *, upper(concat(caption, ' ', hashtags)) AS text FROM ig_posts) s
JOIN typed_posts t ON t.platform = 'Instagram' AND t.sheet_row = s.sheet_row
