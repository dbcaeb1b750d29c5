-- Each comment row's intent by the star's keywords.
-- uses: comment_texts
SELECT platform, sheet_row,
       CASE WHEN regexp_matches(text, 'THANK YOU FOR REACHING|INBOX US') THEN 'Brand Reply'
            WHEN regexp_matches(text, 'FRAUD|WORST|SCAM|LATE|DELIVERY|SHIPMENT|REFUND')
                THEN 'Customer Complaint'
            WHEN regexp_matches(text, 'PRICE|HOW MUCH|ORDER|LINK|DM') THEN 'Sales Inquiry'
            WHEN regexp_matches(text, 'RESTOCK|SOLD OUT|AVAILABLE') THEN 'Restock Request'
            WHEN regexp_matches(text, 'BEAUTIFUL|LOVE|NICE') THEN 'Positive Engagement'
            ELSE 'General Comment' END AS customer_intent
FROM comment_texts
