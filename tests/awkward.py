"""Generate small input tables that consist mostly of edge cases.

All names, comments and malformed payloads are synthetic. Values are sampled from short lists, so
IDs, timestamps and pages collide often. Row numbers are sparse enough to spread a group over
several blocks of the running aggregates.
"""

import json
import random
from datetime import datetime, timedelta

PAGES = [
    "Alpha",
    "Alpha",
    "Alpha",
    "alpha",
    "Alpha ",
    "",
    "Émeraude",
    "😀 Co",
    "Ｚed",
    "O'Hara",
]
PLATFORMS = ["Facebook", "Instagram"]
POST_IDS = [str(5_000_000_000_000_000 + n) for n in range(40)]
LONG_IDS = ["7000000000000000001", "7000000000000000002", "9223372036854775807"]
BAD_IDS = [
    None,
    "",
    "7.00000E+18",
    " 12",
    "12\n",
    "-5",
    "007",
    "9223372036854775808",
    "١٢",
]
BAD_TIMES = [
    None,
    "",
    "yesterday",
    "1772978709",
    "2026-03-08",
    "2026-13-40T10:00:00Z",
    "2026-02-30 10:00:00",
    "2026-03-08T24:00:00",
    "2026-3-8T10:00:00.000Z",
    " 2026-03-08T10:00:00",
    "2026-03-08T10:00",
]
COUNTS = [0.0, 0.0, 1.0, 2.0, 3.9, 7.0, 120.0, 250_000.0, -1.0, -0.0, -0.5, 3e9, None]
BAD_COUNTS = [float("nan"), float("inf"), float("-inf"), 1e19]
LIKES_TEXTS = [
    "12",
    "12.0",
    " 7 ",
    "\t3\n",
    "-1",
    "-1.5",
    "-0.0",
    "1.2K",
    "n/a",
    "",
    None,
    "3000000000",
    "1.",
    ".5",
    "+4",
    "1e3",
    "\u00a07",
]
AUTHORS = [None, "", "Unknown", "unknown", " Mira ", "ÉLAN", "élan", *"abcdefghijklmn"]
POST_TEXTS = [
    None,
    "",
    " ",
    "Wholesale catalogue",
    "30% off for Eid",
    "30%  off",
    "ramazan lawn",
    "SS’26",
    "ss'26 velvet",
    "Khaddar, pret",
    "ready to wear",
    "Ready\u00a0to wear",
    "unstitched chiffon",
    'He said "summer",\r\nthen \\ left\n',
    "# spring",
    "iftar",
    "Eid",
]
COMMENT_TEXTS = [
    None,
    "",
    "  ",
    "chocolate",
    "late late",
    "Worst. Price?",
    "refund",
    "scam",
    "pp",
    "admin",
    "DM",
    "Please inbox us",
    "inbox us",
    "thank you for reaching out",
    "restock pls",
    "sold out",
    "❤",
    "❤️",
    "love it 🔥",
    "Follow my page",
    "follow my PAGE",
    "follow my page 2",
    "vines.store",
    "ac service",
    "vinesXstore",
    "قیمت بتا دیں",
    "@A.b. and @c_d,@@e @... x@Unknown",
    "@b @c @d",
    "100% (xl) ${user} it's \\ ok",
    "ok\rthen",
]
MALFORMED_PAYLOADS = [
    '{"id": "5',
    "<html>",
    "[]",
    "",
    "null",
    '{"id": 1} tail',
    '[{"id": 1}]',
]

_MISSING = object()


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, common: list, edge_cases: list = (), edge_case_rate: float = 0.15):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else common
        )

    def numbered(self, id_column: str, count: int, make_row) -> list[dict]:
        row_ids = sorted(self.random.sample(range(1, 300 * 2000, 2000), count))
        return [{id_column: row_id, **make_row()} for row_id in row_ids]

    def time(self) -> str | None:
        other_days = ["2025-12-31", "2026-01-01", "2026-03-22", "2026-10-01"]
        day = self.pick(["2026-03-08"], other_days, 0.5)
        timestamp = datetime.fromisoformat(day) + timedelta(
            hours=self.pick([0, 0, 1, 6, 12, 24]), seconds=self.pick([0, 0, 1, 3599])
        )
        formats = [
            "%Y-%m-%dT%H:%M:%S.000Z",
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S+05:00",
        ]
        return self.pick([timestamp.strftime(fmt) for fmt in formats], BAD_TIMES)

    def sheet_cells(self, platform: str) -> dict:
        return {
            "platform": self.pick([platform], [None, platform.lower(), *PLATFORMS]),
            "page": self.pick(PAGES, [None], 0.05),
            "post_id": self.pick(POST_IDS[:30] + LONG_IDS, BAD_IDS),
            "post_url": self.url(),
            "scraped_at": self.time(),
        }

    def url(self) -> str | None:
        valid_urls = [
            f"https://fb.example/{segment}/{n}"
            for segment in ("Posts", "reel", "v")
            for n in (1, 2)
        ]
        return self.pick(valid_urls, [None, ""])

    def post(self, platform: str) -> dict:
        count_columns = [
            "likes",
            "shares",
            "comments_count",
            "image_count",
            "child_posts_count",
        ]
        return {
            **self.sheet_cells(platform),
            **{name: self.pick(COUNTS, BAD_COUNTS) for name in count_columns},
            "posted_at": self.time(),
            "post_text": self.pick(POST_TEXTS),
            "caption": self.pick(POST_TEXTS),
            "short_code": self.pick([None, "", "Ab1"]),
            "media_type": self.pick(["Image", "VIDEO", " Image", "", None]),
            "hashtags": self.pick(
                [None, "", "New, new ,,Été", "to wear", "\tnew, ÉTÉ", "sale"]
            ),
            "mentions": self.pick([None, "", "a, B ,unknown", "mira,,c"]),
            "owner_username": self.pick(AUTHORS),
            "owner_id": self.pick(["70", "-40000", "", None]),
            "comments_disabled": self.pick([True, False, None]),
        }

    def comment_id(self) -> str | None:
        valid_ids = [f"{prefix}{n}" for prefix in ("", "", "'") for n in range(150)]
        return self.pick(
            valid_ids, [None, "", "'", "1_comment_0", "x" * 99 + "'y"], 0.1
        )

    def comment(self, platform: str) -> dict:
        comment_id = self.comment_id()
        author = self.pick(AUTHORS)
        commented_at = self.time()
        row = {
            **self.sheet_cells(platform),
            "post_id": self.pick(POST_IDS[:1], POST_IDS + LONG_IDS + BAD_IDS, 0.6),
            "comment_text": self.pick(COMMENT_TEXTS),
        }
        if platform == "Instagram":
            return row | {
                "comment_id": comment_id,
                "author_username": author,
                "author_id": self.pick(["255", "0", None]),
                "comment_id_old": self.pick(["1.5", "2", ""]),
                "comment_id_new": self.pick(["2026-03-08 10:00:00", None]),
                "comment_posted_at": commented_at,
                "comment_likes": self.pick(COUNTS, BAD_COUNTS),
                "replies_count": self.pick(COUNTS, BAD_COUNTS),
            }
        return row | {
            "post_id": self.pick(
                [float(self.pick(POST_IDS[:1], POST_IDS, 0.6))], [None, *BAD_COUNTS]
            ),
            "comment_id_treated": comment_id,
            "comment_author": author,
            "comment_date": commented_at,
            "comment_likes": self.pick(LIKES_TEXTS),
            "f10": self.pick([None, "2026-03-08"]),
        }

    def json_object(self, **fields) -> dict:
        """Build a JSON object in which any field may be missing, null or empty."""
        corrupted = {
            name: self.pick([value], [_MISSING, None, ""], 0.2)
            for name, value in fields.items()
        }
        return {
            name: value for name, value in corrupted.items() if value is not _MISSING
        }

    def payload(self, item: dict) -> str:
        text = json.dumps(item, ensure_ascii=self.pick([True, False]))
        return self.pick([text], MALFORMED_PAYLOADS, 0.08)

    def json_count(self):
        return self.pick([0, 3, -1, 2**63 - 2**62], ["12", 1.5, 2**64, True, [1]])

    def json_key(self):
        return self.pick(
            POST_IDS[24:] + LONG_IDS, [0, "0", int(POST_IDS[39]), "ruined"]
        )

    def json_text(self):
        return self.pick(COMMENT_TEXTS, ["😀" * 1200 + " refund"], 0.05)

    def embedded_comment(self):
        owner = self.json_object(
            id="80",
            username="mira",
            full_name="Mira M",
            fbid_v2=178,
            profile_pic_url="p.jpg",
            is_verified=self.pick([True, False, "true"]),
            is_private=True,
        )
        comment = self.json_object(
            id=self.comment_id(),
            text=self.json_text(),
            commentUrl="c",
            timestamp=self.time(),
            ownerUsername="mira_2",
            ownerId=81,
            ownerProfilePicUrl="q.jpg",
            likesCount=self.json_count(),
            repliesCount=1,
            owner=self.pick([owner], ["mira", [owner]]),
        )
        return self.pick([comment], [None, 7, {}], 0.1)

    def post_item(self) -> dict:
        platform = self.pick(PLATFORMS, ["facebook"], 0.03)
        item = self.json_object(
            id=self.json_key(), url=self.url(), likes=self.pick([0, 7, -1, "9"])
        )
        if platform == "Instagram":
            item |= self.json_object(
                shortCode="Ab1",
                type="Image",
                caption=self.json_text(),
                timestamp=self.time(),
                hashtags=self.pick([["sale", None, "sale"], [], "sale"]),
                mentions=["a", "b"],
                likesCount=self.pick([7, 120, -1]),
                commentsCount=self.pick([0, 2]),
                ownerId=70,
                images=self.pick([[], ["1.jpg", "2.jpg"], [None], {}]),
                childPosts=[{}, {"a": [1]}],
                isCommentsDisabled=self.pick([True, False, 1]),
                firstComment=self.json_text(),
                latestComments=[
                    self.embedded_comment() for _ in range(self.pick([0, 1, 3]))
                ],
            )
        else:
            item |= self.json_object(
                postId=self.json_key(),
                time=self.time(),
                timestamp=self.pick([0, 1772978709]),
                text=self.json_text(),
                shares=self.pick([0, 1, 1.5, 2**64]),
                comments=2,
                URL="x",
            )
        error_item = {"url": "https://fb.example/alpha", "error": "no_items"}
        item = self.pick([item], [error_item, {}], 0.08)
        return {
            **self.fetch(),
            "platform": platform,
            "page": self.pick(PAGES),
            "payload": self.payload(item),
        }

    def comment_item(self) -> dict:
        item = self.json_object(
            commentId=self.comment_id(),
            id=self.pick([0, 5]),
            profileName=self.pick(AUTHORS),
            author="Mira",
            text=self.json_text(),
            date=self.time(),
            timestamp=self.pick([0, 17]),
            likesCount=self.pick(["0", 0, "1.2K", 4]),
            likes=self.pick([0, 6]),
        )
        return {
            **self.fetch(),
            "post_url": self.url() or "",
            "payload": self.payload(item),
        }

    def fetch(self) -> dict:
        run_no = self.pick([2, 3, 7, 8])
        return {
            "run_no": run_no,
            "fetched_at": datetime(2026, 12, run_no, 2, 0, 0, 250_000),
        }

    def progress_file(self) -> dict:
        def make_page_progress() -> dict:
            return self.json_object(
                completed=self.pick([True, False, "true"]),
                posts_scraped=self.pick([0, 2, 500, "3"]),
                comments_scraped=self.pick([0, 9, 1.5]),
                last_seen_post_id=self.json_key(),
                scraped_post_ids=[
                    self.pick([self.json_key()], [None, ""]) for _ in range(4)
                ],
                last_scraped_at="2026-11-29T02:00:00+00:00",
            )

        sections = {
            section: {
                page: self.pick([make_page_progress()], [None])
                for page in self.random.sample(PAGES, 3)
            }
            for section in ("facebook_pages", "instagram_pages")
        }
        return {"body": self.payload(self.json_object(**sections))}

    def target(self) -> dict:
        urls = ["https://fb.example/Alpha/", "https://fb.example/alpha", "//", "zed"]
        return {
            "platform": self.pick(PLATFORMS),
            "page": self.pick(PAGES),
            "page_url": self.pick(urls),
        }

    def label(self) -> dict:
        intents = [
            "Sales Inquiry",
            "General Comment",
            "Spam / Bot",
            "Customer Complaint",
            None,
        ]
        return {
            "platform": self.pick(PLATFORMS),
            "comment_id": str(self.random.randrange(160)),
            "intent": self.pick(intents),
        }

    def competitor(self) -> dict:
        handle_columns = ["website_url", "fb_page", "ig_handle", "tiktok_handle"]
        return {
            "company": self.pick(["Alpha", "Zed"]),
            **{
                name: self.pick(["ALPHA", "zed", "other", "", None])
                for name in handle_columns
            },
        }

    def rule(self) -> dict:
        keywords = [
            "late",
            "e",
            "100%",
            "(XL)",
            "${user}",
            "it's \\",
            "❤",
            " ",
            "",
            None,
            "a.b",
        ]
        return {
            "rule_set": self.pick(["one", "two", "it's"]),
            "priority": self.pick([1, 2]),
            "topic": self.pick(["A", "B", "Other"]),
            "keyword": self.pick(keywords),
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return {
        "fb_posts": generator.numbered(
            "sheet_row", 170, lambda: generator.post("Facebook")
        ),
        "ig_posts": generator.numbered(
            "sheet_row", 120, lambda: generator.post("Instagram")
        ),
        "fb_comments": generator.numbered(
            "sheet_row", 290, lambda: generator.comment("Facebook")
        ),
        "ig_comments": generator.numbered(
            "sheet_row", 290, lambda: generator.comment("Instagram")
        ),
        "post_payloads": generator.numbered("item_id", 290, generator.post_item),
        "comment_payloads": generator.numbered("item_id", 100, generator.comment_item),
        "progress_files": generator.numbered("file_id", 8, generator.progress_file),
        "page_targets": [generator.target() for _ in range(24)],
        "intent_labels": generator.numbered("label_id", 150, generator.label),
        "competitors": [generator.competitor() for _ in range(5)],
        "topic_rules": generator.numbered("rule_id", 16, generator.rule),
    }
