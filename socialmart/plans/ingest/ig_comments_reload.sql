-- The comments in the newest payload of each Instagram post.
-- uses: post_objects, embedded_comments
SELECT post_id, idx, page, post_url,
       coalesce(element ->> 'id', '') AS comment_id,
       'https://ig.example/p/' || post_id || '#comment_' || comment_id AS comment_url,
       comment_text,
       coalesce(element ->> 'ownerUsername', '') AS author_username,
       coalesce(nullif(element ->> '$.owner.full_name', ''), element ->> '$.owner.username',
                '') AS author_full_name,
       coalesce(element ->> '$.owner.id', element ->> 'ownerUsername', '') AS author_id,
       author_fbid,
       coalesce(element ->> 'ownerProfilePicUrl', '') AS author_profile_pic_url,
       is_verified, is_private, comment_likes, replies_count, comment_posted_at, scraped_at
FROM embedded_comments
WHERE post_id <> '' AND item_id IN (
    SELECT max(item_id) FROM post_objects WHERE platform = 'Instagram' GROUP BY doc ->> 'id')
