-- What incremental ingest loads in each run, by platform and in all.
-- uses: applied_fetches
WITH lines AS (
    SELECT DISTINCT run_no, unnest(['Facebook', 'Instagram', 'Total']) AS platform
    FROM post_payloads
)
SELECT l.run_no, l.platform, count(page) AS pages, coalesce(sum(posts), 0)::BIGINT AS posts,
       coalesce(sum(comments), 0)::BIGINT AS comments,
       count(*) FILTER (NOT boundary_found) AS missed_boundaries
FROM lines l
LEFT JOIN applied_fetches f ON f.run_no = l.run_no AND l.platform IN (f.platform, 'Total')
GROUP BY l.run_no, l.platform
