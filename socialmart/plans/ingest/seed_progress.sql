-- The tracked pages' state after seeding.
-- uses: seeded_pages
SELECT platform, page, false AS completed, posts_scraped, comments_scraped, last_seen_post_id,
       len(known) AS known_count
FROM seeded_pages
