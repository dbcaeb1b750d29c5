"""Keyword rules that classify posts by campaign and comments by intent.

Keywords match as substrings of the upper-cased text, and earlier rules take precedence.
The star schema rules feed the published tables; the exploration rules are broader analyst drafts.
"""

from socialmart.functions.keywords import RuleSet

CORE_CAMPAIGN = "Core Brand Campaign"

BRAND_REPLY = "Brand Reply"
COMPLAINT = "Customer Complaint"
SALES_INQUIRY = "Sales Inquiry"
RESTOCK_REQUEST = "Restock Request"
POSITIVE = "Positive Engagement"
GENERAL = "General Comment"
SPAM = "Spam / Bot"

# Star schema campaign keywords, for both platforms.
STAR_CAMPAIGNS = RuleSet(
    [
        ("Promotional Sale", ["SALE", "% OFF"]),
        ("Eid Collection", ["EID"]),
        ("Ramadan Edit", ["RAMADAN", "RAMAZAN"]),
        ("Summer Lawn", ["SUMMER", "LAWN"]),
        ("Winter Collection", ["WINTER", "KHADDAR"]),
        ("Ready to Wear", ["PRET", "READY TO WEAR"]),
        ("Unstitched Collection", ["UNSTITCHED"]),
    ],
    default=CORE_CAMPAIGN,
)

# Star schema intent keywords, for both platforms.
STAR_INTENTS = RuleSet(
    [
        (BRAND_REPLY, ["THANK YOU FOR REACHING", "INBOX US"]),
        (
            COMPLAINT,
            ["FRAUD", "WORST", "SCAM", "LATE", "DELIVERY", "SHIPMENT", "REFUND"],
        ),
        (SALES_INQUIRY, ["PRICE", "HOW MUCH", "ORDER", "LINK", "DM"]),
        (RESTOCK_REQUEST, ["RESTOCK", "SOLD OUT", "AVAILABLE"]),
        (POSITIVE, ["BEAUTIFUL", "LOVE", "NICE"]),
    ],
    default=GENERAL,
)

# Exploration campaign keywords for Facebook post text.
FACEBOOK_CAMPAIGNS = RuleSet(
    [
        ("Promotional Sale", ["SALE", "% OFF", "REDUCTION", "CLEARANCE"]),
        ("Eid Collection", ["EID"]),
        ("Ramadan Edit", ["RAMADAN", "RAMAZAN"]),
        ("Summer Lawn", ["SUMMER", "LAWN"]),
        ("Spring Collection", ["SPRING"]),
        ("Winter Collection", ["WINTER", "KHADDAR", "VELVET", "LINEN"]),
        ("Ready to Wear / Pret", ["PRET", "READY TO WEAR", "FUSION"]),
        ("Unstitched Collection", ["UNSTITCHED"]),
    ],
    default="Core Collection / Brand Campaign",
)

# Exploration campaign keywords for Instagram captions and hashtags.
INSTAGRAM_CAMPAIGNS = RuleSet(
    [
        ("Promotional Sale", ["SALE", "% OFF", "REDUCTION", "CLEARANCE"]),
        ("Eid Collection", ["EID"]),
        ("Ramadan Edit", ["RAMADAN", "RAMAZAN", "IFTAR", "IFTAARI"]),
        ("Spring/Summer Collection", ["SUMMER", "LAWN", "SPRING", "SS'26", "SS’26"]),
        ("Winter Collection", ["WINTER", "KHADDAR", "VELVET", "LINEN"]),
        ("Formals / Luxury", ["FORMAL", "KHAAS", "CHIFFON"]),
        ("Ready to Wear / Pret", ["PRET", "READY TO WEAR", "FUSION"]),
        ("Unstitched Collection", ["UNSTITCHED", "CHIKANKARI"]),
    ],
    default="Core Collection / Brand Campaign",
)

# Exploration intent keywords, for both platforms. Unlike the star schema rules, these detect spam.
EXPLORATION_INTENTS = RuleSet(
    [
        (
            BRAND_REPLY,
            ["THANK YOU FOR REACHING", "APOLOGIES", "HERE IS THE LINK", "INBOX US"],
        ),
        (
            "Customer Complaint / Escalation",
            [
                "DONT ORDER",
                "MONTH",
                "FRAUD",
                "WORST",
                "SCAM",
                "DEFECTED",
                "LATE",
                "NOT RECEIVED",
            ],
        ),
        ("Sales Lead / Inquiry", ["PRICE", "PP", "HOW MUCH", "ORDER", "LINK", "CODE"]),
        (RESTOCK_REQUEST, ["RESTOCK", "SOLD OUT", "AVAILABLE"]),
        (SPAM, ["QURAN", "AC SERVICE", "FOLLOW MY PAGE", "VINES.STORE"]),
        (POSITIVE, ["BEAUTIFUL", "NICE", "AWESOME", "LOVE", "😍", "❤️", "🔥"]),
    ],
    default=GENERAL,
)
