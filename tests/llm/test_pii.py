"""All addresses and numbers in these tests are synthetic or are published test values."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq

from duebook.llm.pii import detect_pii, personal_data, redact_pii
from tests.llm.samples import documents
from tests.support import rows_of


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 12 <= len(extract_digits(t)) <= 19
        and is_luhn_valid(extract_digits(t)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts: list) -> list[list[tuple]]:
    rows = rows_of(detect_pii(documents(spark, [(None, text) for text in texts])))
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_base_spans_match_reference_patterns_in_any_context(spark):
    parts = [
        *"@@..  -+a019(\n",
        "😀",
        "é",
        "255",
        "256",
        "0001",
        "x@y.z",
        "1.2.3",
        "+44 20 7946",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        " version ",
        " order ",
        " test ",
    ]
    rng = random.Random(0)
    texts = [None, "", *("".join(rng.choices(parts, k=n % 40)) for n in range(3000))]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span[0] in REFERENCE_PATTERNS
        ] == find_reference_spans(text), text


def test_long_inputs_avoid_excessive_backtracking_and_stack_overflow(spark):
    repetitive_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "+1" + " " * 300_000,
    ]
    texts = [*repetitive_texts, "a@" + "b." * 50_000, "é a@b.c " * 10_000]
    assert [len(spans) for spans in collect_spans(spark, texts)] == [
        0,
        0,
        0,
        0,
        1,
        10_000,
    ]


def test_validates_checksums_and_adjusts_score_for_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.7)],
        "VISA: 4111 1111 1111 1111": [("card", 1.0)],
        "4111 1111 1111 1111 is the order": [("card", 0.5)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.7)],
        "GB83 WEST 1234 5698 7654 32": [],
        "cpf 111.444.777-35": [("cpf", 0.8)],
        "111.444.777-36 or 111.111.111-11": [],
        "part 078-05-1120": [],
        "SSN 078-05-1120, not ssn 666-05-1120": [("ssn", 0.5)],
    }
    actual = [
        [(span[0], span[3]) for span in spans]
        for spans in collect_spans(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    bom = chr(0xFEFF)
    original = [
        None,
        "",
        "plain",
        f"😀 a@b.c{bom} é 10.0.0.1",
        "x a@10.0.0.1.org!",
        "a@b.c",
        "a@b.c",
    ]
    redacted = [
        None,
        "",
        "plain",
        f"😀 <email>{bom} é <ip>",
        "x <email>!",
        "<email>",
        "<email>",
    ]
    input_df, expected_df = (
        documents(spark, [(1, text) for text in texts])
        for texts in (original, redacted)
    )
    assert rows_of(redact_pii(input_df)) == rows_of(expected_df)
    assert collect_spans(spark, []) == []


def test_query_matches_reference_patterns(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    actual = rows_of(personal_data(spark, str(data_root / "sf0.01")))
    assert len(actual) == len(texts)
    for row in actual:
        spans = find_reference_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{k}"] == sum(span[0] == k for span in spans)
            for k in REFERENCE_PATTERNS
        )
