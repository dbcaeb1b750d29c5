-- Every readable post and comment object, with its kind.
-- uses: post_objects, comment_objects, embedded_comments
SELECT 'fb_post' AS source, item_id, 0 AS idx, run_no, doc FROM post_objects
WHERE platform = 'Facebook'
UNION ALL
SELECT 'ig_post', item_id, 0, run_no, doc FROM post_objects WHERE platform = 'Instagram'
UNION ALL
SELECT 'fb_comment', item_id, 0, run_no, doc FROM comment_objects
UNION ALL
SELECT 'ig_comment', item_id, idx, run_no, element FROM embedded_comments
WHERE json_type(element) = 'OBJECT'
