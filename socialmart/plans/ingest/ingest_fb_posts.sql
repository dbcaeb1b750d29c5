-- Raw rows of the landed Facebook posts.
-- uses: post_objects
SELECT item_id, run_no, platform, page,
       coalesce(given['url'], '') AS post_url,
       coalesce(given['postId'], given['id'], '') AS post_id,
       coalesce(given['time'], given['timestamp'], '') AS posted_at,
       coalesce(left(given['text'], 500), '') AS post_text,
       coalesce(counts['likes'], 0) AS likes,
       coalesce(counts['shares'], 0) AS shares,
       coalesce(counts['comments'], 0) AS comments_count,
       fetched_at AS scraped_at
FROM post_objects
WHERE platform = 'Facebook'
