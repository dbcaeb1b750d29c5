-- Each comment row's intent by the exploration keywords.
-- uses: comment_texts
SELECT platform, sheet_row,
       CASE WHEN regexp_matches(text, 'THANK YOU FOR REACHING|APOLOGIES|HERE IS THE LINK|INBOX US')
                THEN 'Brand Reply'
            WHEN regexp_matches(text,
                                'DONT ORDER|MONTH|FRAUD|WORST|SCAM|DEFECTED|LATE|NOT RECEIVED')
                THEN 'Customer Complaint / Escalation'
            WHEN regexp_matches(text, 'PRICE|PP|HOW MUCH|ORDER|LINK|CODE')
                THEN 'Sales Lead / Inquiry'
            WHEN regexp_matches(text, 'RESTOCK|SOLD OUT|AVAILABLE') THEN 'Restock Request'
            WHEN regexp_matches(text, 'QURAN|AC SERVICE|FOLLOW MY PAGE|VINES\.STORE')
                THEN 'Spam / Bot'
            WHEN regexp_matches(text, 'BEAUTIFUL|NICE|AWESOME|LOVE|😍|❤️|🔥')
                THEN 'Positive Engagement'
            ELSE 'General Comment' END AS explore_intent
FROM comment_texts
