-- The star's intent labels against the exploration's.
-- uses: intent_star, exploration_intents
SELECT platform, customer_intent AS star_intent, explore_intent, count(*) AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY platform, customer_intent) AS star_share,
       min(sheet_row) AS example_row
FROM intent_star JOIN exploration_intents USING (platform, sheet_row)
GROUP BY platform, customer_intent, explore_intent
