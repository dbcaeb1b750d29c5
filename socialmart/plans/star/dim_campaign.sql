-- The campaign categories that posts have, numbered by name.
-- uses: campaign_star
SELECT (row_number() OVER (ORDER BY campaign_category))::INT AS campaign_id, campaign_category
FROM (SELECT DISTINCT campaign_category FROM campaign_star)
