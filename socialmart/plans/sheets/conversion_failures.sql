-- For each typed column, the filled cells and those whose typed value is null.
-- uses: typed_posts, typed_comments, explore_fb_comments
WITH cells AS (
    SELECT 'fb_posts' AS sheet, unnest([
        {column_name: 'post_id', filled: s.post_id <> '', lost: t.post_id IS NULL},
        ('posted_at', s.posted_at <> '', t.posted_at IS NULL),
        ('date_key', s.posted_at <> '', t.date_key IS NULL),
        ('likes', s.likes IS NOT NULL, t.likes IS NULL),
        ('shares', s.shares IS NOT NULL, t.shares IS NULL),
        ('comments_count', s.comments_count IS NOT NULL, t.comments_count IS NULL),
        ('scraped_at', s.scraped_at <> '', t.scraped_at IS NULL)], recursive := true)
    FROM fb_posts s JOIN typed_posts t ON t.platform = 'Facebook' AND t.sheet_row = s.sheet_row
    UNION ALL
    SELECT 'ig_posts', unnest([
        ('post_id', s.post_id <> '', t.post_id IS NULL),
        ('posted_at', s.posted_at <> '', t.posted_at IS NULL),
        ('date_key', s.posted_at <> '', t.date_key IS NULL),
        ('likes', s.likes IS NOT NULL, t.likes IS NULL),
        ('comments_count', s.comments_count IS NOT NULL, t.comments_count IS NULL),
        ('scraped_at', s.scraped_at <> '', t.scraped_at IS NULL)], recursive := true)
    FROM ig_posts s JOIN typed_posts t ON t.platform = 'Instagram' AND t.sheet_row = s.sheet_row
    UNION ALL
    SELECT 'fb_comments', unnest([
        ('post_id', s.post_id IS NOT NULL, t.post_id IS NULL),
        ('commented_at', s.comment_date <> '', t.commented_at IS NULL),
        ('date_key', s.comment_date <> '', t.date_key IS NULL),
        ('comment_likes', s.comment_likes <> '', try_cast(e.comment_likes AS INT) IS NULL),
        ('scraped_at', s.scraped_at <> '', t.scraped_at IS NULL)], recursive := true)
    FROM fb_comments s
    JOIN typed_comments t ON t.platform = 'Facebook' AND t.sheet_row = s.sheet_row
    JOIN explore_fb_comments e ON e.sheet_row = s.sheet_row
    UNION ALL
    SELECT 'ig_comments', unnest([
        ('post_id', s.post_id <> '', t.post_id IS NULL),
        ('commented_at', s.comment_posted_at <> '', t.commented_at IS NULL),
        ('date_key', s.comment_posted_at <> '', t.date_key IS NULL),
        ('comment_likes', s.comment_likes IS NOT NULL,
         try_cast(floor(s.comment_likes) AS INT) IS NULL),
        ('scraped_at', s.scraped_at <> '', t.scraped_at IS NULL)], recursive := true)
    FROM ig_comments s
    JOIN typed_comments t ON t.platform = 'Instagram' AND t.sheet_row = s.sheet_row
)
SELECT sheet, column_name,
       count(*) FILTER (cells.filled) AS filled,
       count(*) FILTER (cells.filled AND lost) AS failed
FROM cells
GROUP BY sheet, column_name
