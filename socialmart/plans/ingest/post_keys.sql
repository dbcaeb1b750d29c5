-- Each readable post item's key and position in its fetch.
-- uses: post_objects
SELECT item_id, run_no, platform, page,
       (row_number() OVER (PARTITION BY run_no, platform, page ORDER BY item_id) - 1)::INT AS pos,
       if(platform = 'Facebook', coalesce(given['postId'], given['id'], given['url'], ''),
          coalesce(given['id'], given['shortCode'], given['url'], '')) AS post_key
FROM post_objects
WHERE platform IN ('Facebook', 'Instagram')
