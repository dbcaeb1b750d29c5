-- Every typed comment row with its intent, and without apostrophes in its id.
-- uses: typed_comments, intent_star
SELECT * REPLACE (replace(comment_id, '''', '') AS comment_id)
FROM typed_comments JOIN intent_star USING (platform, sheet_row)
