-- Each competitor's handles, and whether a tracked page has that handle.
WITH handles AS (
    SELECT DISTINCT company,
           unnest(['website', 'linkedin', 'facebook', 'instagram', 'youtube', 'tiktok']) AS network,
           unnest([website_url, linkedin_url, fb_page, ig_handle, yt_channel_url,
                   tiktok_handle]) AS handle
    FROM competitors
)
SELECT *, EXISTS (
    SELECT 1 FROM page_targets
    WHERE lower(platform) = network
      AND lower(regexp_extract(page_url, '([^/]+)/*$', 1)) = lower(handle)) AS tracked
FROM handles
WHERE handle <> ''
