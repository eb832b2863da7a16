"""PII detection and redaction using regex matching, validators and context-based scoring.

All logic is row-level column expressions, so there is no shuffle. The patterns use possessive
quantifiers and only match from the start of a run of their characters. They find the same matches
as their backtracking equivalents, but in linear time and without recursion, however long the run.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.arrays import flatten_null_safe, prefix_sums
from duebook.functions.columns import evaluate_once, null_as_false
from duebook.llm.checksums import digit_count, passes_luhn, passes_mod_11, passes_mod_97
from duebook.llm.corpus import doc_id, read_documents, text_or_empty

MIN_SCORE = 0.4
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    A match of `pattern` that passes the `confirm` validator gets the base `score`. Nearby words
    matching `supporting` raise the score and those matching `opposing` lower it; both are
    case-insensitive regexes. Texts that do not contain the literal `marker` are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str = "example|sample|test|dummy"
    confirm: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: null_as_false(octet.try_cast("int") <= 255)
    )


# PII types with formats distinctive enough that context never lowers their score below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.7,
        supporting="e-?mail|mail|contact|write|courriel|correo|kontakt",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        supporting="ip|ipv4|address|host|server|client|login",
        opposing="version|release|build|section",
        confirm=_is_valid_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        score=0.7,
        supporting="card|visa|mastercard|amex|credit|debit|carte|tarjeta|karte",
        opposing="order|tracking|isbn|serial",
        confirm=lambda match: digit_count(match).between(12, 19) & passes_luhn(match),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.6,
        supporting="phone|tel|call|mobile|fax|téléphone|teléfono|telefon",
        confirm=lambda match: digit_count(match).between(9, 15),
        marker="+",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z]{2}(?<!\w{3})[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.7,
        supporting="iban|account|bank|transfer|compte|cuenta|konto",
        confirm=passes_mod_97,
    ),
    Recognizer(
        "cpf",
        r"[0-9]{3}(?<!\w{4})\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        score=0.5,
        supporting="cpf|tax|contribuinte",
        confirm=passes_mod_11,
        marker="-",
    ),
    # A US Social Security number has no check digit, so it requires a supporting context word.
    Recognizer(
        "ssn",
        r"[0-8][0-9]{2}(?<!\w{4}|000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        score=0.2,
        supporting="ssn|social security",
        marker="-",
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (kind, start, end, score), sorted by start and then recognizer order.

    Offsets are zero-based, end-exclusive and measured in code points. Matches of one kind are
    leftmost and non-overlapping, and substrings of a match that fails validation are not retried.
    Spans of different kinds may overlap.
    """
    span_arrays = (
        _find_recognizer_spans(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    spans = F.filter(
        flatten_null_safe(F.array(*span_arrays)),
        lambda span: span["score"] >= min_score,
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return an array with a span for each match, or a null element where validation fails.

    Spark has no function for the offsets of all matches, so they are derived from the lengths of
    the matches and of the gaps from splitting on the same pattern. The gaps also supply context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = F.get(matches, i)
            span = F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_with_context(
                    recognizer, F.get(gaps, i), F.get(gaps, i + 1)
                ).alias("score"),
            )
            return F.when(recognizer.confirm(match), span)

        lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.transform(prefix_sums(lengths), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            evaluate_once(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(
        text.contains(recognizer.marker), evaluate_once(matches, build_spans_if_matched)
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))

    def context_contains(pattern: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{pattern})\b").cast("int")

    bonus = CONTEXT_BONUS * context_contains(recognizer.supporting)
    penalty = CONTEXT_PENALTY * context_contains(recognizer.opposing)
    return F.least(F.round(recognizer.score + bonus - penalty, 2), F.lit(1.0))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `<kind>`. Overlapping spans share one placeholder."""
    # UTF-32 is fixed-width, so a character can be located without scanning from the start.
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(encoded, start * 4 + 1, (end - start) * 4)
        return F.decode(F.concat(byte_order_mark, byte_slice), "UTF-32")

    def replace_spans(encoded: Column, ends: Column) -> Column:
        # With starts and ends both sorted, the text from end n to start n + 1 is outside all spans.
        def build_segment(span: Column, i: Column) -> Column:
            gap = decode_slice(encoded, F.get(ends, i), span["start"])
            segment = F.concat(gap, F.lit("<"), span["kind"], F.lit(">"))
            return F.when(F.get(ends, i) <= span["start"], segment)

        suffix = decode_slice(encoded, F.element_at(ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    ends = F.sort_array(F.array_append(spans["end"], 0))
    masked_text = evaluate_once(
        F.encode(text, "UTF-32"),
        lambda encoded: evaluate_once(ends, lambda e: replace_spans(encoded, e)),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row.

    Rows are processed independently, regardless of id or text length. Null and empty texts have no
    spans. Empty input returns no rows.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return texts.select(
        "doc_id", find_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows, other columns and null texts."""
    text = F.col("text").cast("string")
    spans = find_spans(text, recognizers, min_score)
    return docs.withColumn(
        "text", evaluate_once(spans, lambda bound_spans: mask_spans(text, bound_spans))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, and all its PII spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )
