-- Precision and recall of the keyword rules against the hand labels.
-- uses: current_comments
WITH labels AS (
    SELECT platform, comment_id, arg_max(intent, label_id) AS by_hand
    FROM intent_labels WHERE intent IS NOT NULL GROUP BY ALL
),
matches AS (
    SELECT by_hand, customer_intent AS by_rules,
           unnest(list_distinct([by_hand, customer_intent])) AS intent
    FROM labels JOIN current_comments USING (platform, comment_id)
)
SELECT intent, count(*) FILTER (by_hand = intent) AS reviewed,
       count(*) FILTER (by_rules = intent) AS predicted,
       count(*) FILTER (by_hand = by_rules) AS agreed,
       agreed / nullif(predicted, 0) AS rule_precision, agreed / nullif(reviewed, 0) AS rule_recall
FROM matches
GROUP BY intent
