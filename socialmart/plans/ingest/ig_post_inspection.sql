-- Each landed Instagram post's main values, fields and first embedded comment.
-- uses: ingest_ig_posts, post_objects
SELECT item_id, p.run_no, p.page, post_id, post_url, left(caption, 100) AS caption_start, likes,
       comments_count,
       list_filter(json_keys(doc), lambda name, place: list_position(json_keys(doc), name) = place)
           AS post_fields,
       coalesce(json_array_length(doc, 'latestComments'), 0)::INT AS embedded_comments,
       if(embedded_comments > 0, (doc -> '$.latestComments[0]')::VARCHAR, NULL)
           AS first_comment_json
FROM ingest_ig_posts p JOIN post_objects USING (item_id)
