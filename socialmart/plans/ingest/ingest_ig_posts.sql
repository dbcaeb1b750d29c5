-- Raw rows of the landed Instagram posts.
-- uses: post_objects
SELECT item_id, run_no, platform, page,
       coalesce(doc ->> 'id', '') AS post_id,
       coalesce(doc ->> 'url', '') AS post_url,
       coalesce(doc ->> 'shortCode', '') AS short_code,
       coalesce(doc ->> 'type', '') AS media_type,
       coalesce(left(doc ->> 'caption', 1000), '') AS caption,
       coalesce(array_to_string(doc ->> '$.hashtags[*]', ', '), '') AS hashtags,
       coalesce(array_to_string(doc ->> '$.mentions[*]', ', '), '') AS mentions,
       coalesce(doc ->> 'timestamp', '') AS posted_at,
       coalesce(counts['likesCount'], 0) AS likes,
       coalesce(counts['commentsCount'], 0) AS comments_count,
       coalesce(doc ->> 'ownerFullName', '') AS owner_name,
       coalesce(doc ->> 'ownerUsername', '') AS owner_username,
       coalesce(doc ->> 'ownerId', '') AS owner_id,
       coalesce(json_array_length(doc, 'images'), 0)::INT AS image_count,
       coalesce(doc ->> '$.images[0]', '') AS first_image_url,
       coalesce((doc -> 'isCommentsDisabled')::VARCHAR = 'true', false) AS comments_disabled,
       coalesce(json_array_length(doc, 'childPosts'), 0)::INT AS child_posts_count,
       coalesce(doc ->> 'firstComment', '') AS first_comment,
       fetched_at AS scraped_at
FROM post_objects
WHERE platform = 'Instagram'
