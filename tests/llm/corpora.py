"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung ein ber ge keit ü ach zu pf".split(),
    "ru": "ст но ра во ли ка ше ду пр ый".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in `text` with unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  Leading and   trailing  ",
    "12345 !!! ...",
    "ÉCOLE École école İstanbul ΟΔΟΣ \u212aelvin",
    "no\u00a0break\u2003space\x1cand\x85more",
    "emoji 😀 中文 \x00 nul \ufffd",
    "▁marker▁ ▁▁ in text▁",
    "<s> </s> <unk> a  <|endoftext|> b<|endoftext|>\n\n c's",
    "line\r\nline\r\n\n\nline\n  \n  \nline",
    generate_text(99, 30_000),
    "x" * 50_000,
]

# Edge-case texts, plus a duplicate row, an ID with two different texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    *[(9100, generate_text(98, 40))] * 2,
    (9101, generate_text(97, 40)),
    (9101, generate_text(96, 30)),
    (None, generate_text(95, 20)),
    (None, None),
]


def make_documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in padded_rows]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clash") for name in names})


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()


def write_input_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet to an input directory and return its path."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
