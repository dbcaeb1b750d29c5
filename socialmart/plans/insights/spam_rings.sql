-- Spam accounts with the ring that shared texts connect them to.
-- uses: typed_comments, exploration_intents
WITH RECURSIVE spam AS (
    SELECT platform, author_username, lower(comment_text) AS advert
    FROM typed_comments JOIN exploration_intents USING (platform, sheet_row)
    WHERE explore_intent = 'Spam / Bot' AND author_username NOT IN ('', 'unknown')
),
links AS (
    SELECT DISTINCT platform, a.author_username AS account, b.author_username AS partner
    FROM spam a JOIN spam b USING (platform, advert)
),
reachable(platform, author_username, account) AS (
    SELECT * FROM links
    UNION
    SELECT platform, author_username, partner FROM reachable JOIN links USING (platform, account)
),
rings AS (
    SELECT platform, author_username, min(account) AS ring_id, count(*) AS ring_size
    FROM reachable GROUP BY ALL
)
SELECT platform, author_username, ring_id, ring_size, count(*) AS spam_rows
FROM rings JOIN spam USING (platform, author_username)
GROUP BY ALL
