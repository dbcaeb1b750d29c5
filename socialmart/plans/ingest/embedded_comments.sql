-- The comments inside Instagram post items, with the columns that every load reads alike.
-- uses: post_objects
WITH elements AS (
    SELECT *, unnest(doc -> '$.latestComments[*]') AS element,
           generate_subscripts(doc -> '$.latestComments[*]', 1)::INT - 1 AS idx
    FROM post_objects
    WHERE platform = 'Instagram' AND json_type(doc, '$.latestComments') = 'ARRAY'
)
SELECT item_id, idx, run_no, platform, page, element, fetched_at AS scraped_at,
       coalesce(doc ->> 'id', '') AS post_id,
       coalesce(doc ->> 'url', '') AS post_url,
       coalesce(left(element ->> 'text', 1000), '') AS comment_text,
       coalesce(element ->> '$.owner.fbid_v2', '') AS author_fbid,
       coalesce((element -> '$.owner.is_verified')::VARCHAR = 'true', false) AS is_verified,
       coalesce((element -> '$.owner.is_private')::VARCHAR = 'true', false) AS is_private,
       if(json_type(element, 'likesCount') LIKE '%BIGINT',
          coalesce(try_cast(element ->> 'likesCount' AS BIGINT), 0), 0) AS comment_likes,
       if(json_type(element, 'repliesCount') LIKE '%BIGINT',
          coalesce(try_cast(element ->> 'repliesCount' AS BIGINT), 0), 0) AS replies_count,
       coalesce(element ->> 'timestamp', '') AS comment_posted_at
FROM elements
