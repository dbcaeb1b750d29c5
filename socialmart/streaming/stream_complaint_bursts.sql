-- The complaint alerts once every row has arrived.
-- uses: labelled_comments
WITH complaints AS (
    SELECT DISTINCT page, platform, comment_id, commented_at
    FROM labelled_comments
    WHERE customer_intent = 'Customer Complaint'
      AND page IS NOT NULL AND comment_id IS NOT NULL AND commented_at IS NOT NULL
),
marked AS (
    SELECT *, coalesce(commented_at > lag(commented_at) OVER brand + INTERVAL 6 HOUR, true) AS opens
    FROM complaints
    WINDOW brand AS (PARTITION BY page ORDER BY commented_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY page ORDER BY commented_at) AS burst FROM marked
)
SELECT page, min(commented_at) AS started_at, max(commented_at) AS ended_at, count(*) AS complaints
FROM numbered
GROUP BY page, burst
HAVING count(*) >= 3
