"""Test PII seed detection against reference regexes, plus pattern bootstrapping and redaction.

All addresses, numbers and handles in this file are fictional.
"""

import hashlib
import random
import re

from socialmart.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_text,
)
from socialmart.llm.queries import personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    write_input_tables,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, values

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def brute_force(doc_id: int | None, text: str | None) -> dict:
    matches_by_kind = {
        kind: re.finditer(pattern, text or "") for kind, pattern in PII_PATTERNS.items()
    }
    spans_by_kind = {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in matches
            if is_valid(kind, match[0])
        ]
        for kind, matches in matches_by_kind.items()
    }
    serialized_spans = ",".join(
        span for spans in spans_by_kind.values() for span in spans
    )
    counts = {f"n_{kind}": len(spans) for kind, spans in spans_by_kind.items()}
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": digest,
        "spans": serialized_spans,
    }


def discovered_values(docs, config: BootstrapConfig) -> list[str]:
    spans = find_personal_data(docs, config).selectExpr("text", "inline(spans)")
    identifiers = values(spans.filter("kind = 'identifier'"))
    return sorted(text[start:end] for text, start, end, _ in identifiers)


def test_seed_spans_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    fragments = "a@b.c _ . . - + +1 ( ) @ 😀 7 255 256 0007 1.2.3.4 4111111111111111 555-0100".split()
    texts = [
        *("".join(rng.choices([*fragments, " ", " ", "\n"], k=12)) for _ in range(500)),
        "é😀 a@b.c_d@e.f 1.2.3.4.5 999.1.1.1.1 4111 1111-1111 1111 x +1 (555) 010-0199.",
        "99999999999999999999.1.1.1 and 00000000000000000001.1.1.1",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "x@example.com, " * 3_000,
    ]
    duplicate_or_null_id_rows = [
        (500, texts[500]),
        (None, texts[500]),
        (1, "y@example.org"),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), *duplicate_or_null_id_rows]
    result = personal_data_spans(
        spark, write_input_tables(tmp_path, documents=make_documents(spark, rows))
    )
    seed_rows = [
        {**row, "spans": re.sub(",?identifier:.*", "", row["spans"])}
        for row in collect_records(result)
    ]
    assert_same_rows(seed_rows, [brute_force(*row) for row in rows])


def test_bootstrapping_discovers_unseen_identifiers(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    handles = [f"@user_{i}" for i in range(8)]
    unseen = [*handles, "jo [at] example [dot] com", "(555) 010-0142"]
    sentences = [
        *(f"Reach me on user{i}@example.com" for i in range(30)),
        *(f"reach me on {value}" for value in [*unseen, "2031-01-02"]),
        *(f"my handle: {handle}" for handle in [*handles, "@second_hop"]),
        *(f"on the user{i}@example.com" for i in range(5)),
        *(
            f"on the {value} for me"
            for value in ["2031-01-02", "whole", "v10.2.33"] * 20
        ),
    ]
    rows = [
        (i, f"{generate_text(i, 9)}. {text} {generate_text(~i, 9)}")
        for i, text in enumerate(sentences)
    ]
    docs = make_documents(spark, rows)
    assert discovered_values(docs, BootstrapConfig(iterations=1)) == sorted(
        unseen + handles
    )
    assert discovered_values(docs, BootstrapConfig()) == sorted(
        [*unseen, *handles, "@second_hop"]
    )


def test_redacts_pii_with_conflicting_columns(spark):
    rows = [
        (1, "😀 a@example.com, 192.0.2.1@example.com or +1 555 010 0199"),
        (2, None),
        (3, "ok"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "spans", "document", "kind", "span", "words"
    )
    assert values(
        find_personal_data(docs).select("doc_id", redact_text().alias("text"))
    ) == [
        (1, "😀 <EMAIL>, <IP> or <PHONE>"),
        (2, None),
        (3, "ok"),
    ]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_redacts_nested_adjacent_and_numerous_spans(spark):
    def redact_spans(text: str, spans: list[tuple]) -> str:
        parts, offset = [], 0
        for start, end, kind in spans:
            if start >= offset:
                parts += [text[offset:start], f"<{kind.upper()}>"]
            offset = max(offset, end)
        return "".join(parts) + text[offset:]

    rng, rows = random.Random(2), []
    for length, n_spans in [(1, 1), (9, 4), (256, 30), (257, 3), (1024, 2)] * 20 + [
        (10**6, 40_000)
    ]:
        starts = rng.choices(range(length), k=n_spans)
        ends = [min(start + rng.randint(1, 30), length) for start in starts]
        spans = sorted(zip(starts, ends, rng.choices(list(PII_PATTERNS), k=n_spans)))
        rows.append(("".join(rng.choices("ab é😀\r\n", k=length)), spans))
    schema = "text STRING, spans ARRAY<STRUCT<start BIGINT, end BIGINT, kind STRING>>"
    redacted = spark.createDataFrame(rows, schema).select(redact_text())
    assert [text for (text,) in redacted.collect()] == [
        redact_spans(*row) for row in rows
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = [
        brute_force(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)
    ]
    assert_same_rows(collect_records(personal_data_spans(spark, sample_dir)), expected)
