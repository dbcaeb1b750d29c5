-- The unknown post keys, each with its first item, which is the one taken if all arrive together.
-- uses: post_keys, saved_keys, existing_keys
SELECT platform, page, post_key, min(item_id) AS item_id
FROM post_keys
ANTI JOIN saved_keys USING (platform, page, post_key)
ANTI JOIN existing_keys USING (platform, page, post_key)
WHERE post_key <> ''
GROUP BY ALL
