-- Raw rows of the comments embedded in the landed Instagram posts.
-- uses: embedded_comments
SELECT item_id AS post_item_id, idx, platform, page, post_id, post_url,
       if(json_exists(element, 'id'), coalesce(element ->> 'id', ''),
          post_id || '_comment_' || idx) AS comment_id,
       coalesce(element ->> 'commentUrl', '') AS comment_url,
       comment_text,
       coalesce(nullif(element ->> '$.owner.username', ''), element ->> 'ownerUsername',
                'Unknown') AS author_username,
       coalesce(element ->> '$.owner.full_name', '') AS author_full_name,
       coalesce(element ->> '$.owner.id', element ->> 'ownerId', '') AS author_id,
       author_fbid,
       coalesce(nullif(element ->> '$.owner.profile_pic_url', ''),
                element ->> 'ownerProfilePicUrl', '') AS author_profile_pic_url,
       is_verified, is_private, comment_likes, replies_count, comment_posted_at, scraped_at
FROM embedded_comments
WHERE post_id <> '' AND post_url <> ''
