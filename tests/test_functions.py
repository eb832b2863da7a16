"""Tests for column expressions, using Python's decimal and unicodedata modules as references."""

import random
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.functions.arrays import group_elements
from duebook.functions.money import binary_to_money, prorate, to_money
from duebook.functions.text import bare_tax_id, fold, name_letters, strip_accents
from duebook.functions.variants import parse_json_strict
from tests.plain_json import round_half_up


def apply(spark, column_fn, data_type: str, values: list) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_prorate_is_exact(spark):
    randint = random.Random(1).randint
    rows = [
        (
            Decimal(randint(-(10**digits), 10**digits)) / 100,
            Decimal(randint(0, 200)) / 2,
        )
        for digits in range(1, 13)
        for _ in range(50)
    ]
    rows += [(Decimal("99999999999.99"), Decimal("99.9999"))]
    rows += [(None, Decimal(1)), (Decimal(1), None)]
    df = spark.createDataFrame(rows, "amount decimal(13,2), rate decimal(9,4)")
    expected = [
        round_half_up((amount or 0) * (rate or 0) / Decimal(100), 2)
        for amount, rate in rows
    ]
    assert [
        row[0] for row in df.select(prorate("amount", "rate")).collect()
    ] == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_money_raises_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="does not fit"):
        apply(spark, to_money, "decimal(17,6)", [Decimal("99999999999.995")])


def test_doubles_round_by_their_binary_value(spark):
    randint = random.Random(2).randint
    values = [
        (randint(-(10**d), 10**d) + 0.5) / 100 for d in range(13) for _ in range(80)
    ]
    values += [1.005, 0.125, -0.375, 0.005, 0.0, -0.0, 1e-300, 0.9999]
    expected = [round_half_up(Decimal(value), 2) for value in values]
    assert apply(spark, binary_to_money, "double", values) == expected


def test_strip_accents_removes_only_combining_marks(spark):
    code_points = (*range(0xC0, 0x250), *range(0x388, 0x460), *range(0x1E00, 0x1F00))
    texts = [f" a{chr(code)}  " for code in code_points] + [
        "c\u0327a\u0303o",
        "商🏠",
        "",
    ]
    decomposed = (unicodedata.normalize("NFD", text) for text in texts)
    expected = [
        "".join(c for c in text if not unicodedata.combining(c)) for text in decomposed
    ]
    assert apply(spark, strip_accents, "string", texts) == expected


def test_fold_ignores_case_accents_and_trailing_spaces_only(spark):
    texts = [" cauça\u0303o  ", "a\t", "a\u00a0", "1.0-x", "  ", None]
    assert apply(spark, fold, "string", texts) == [
        " CAUCAO",
        "A\t",
        "A\u00a0",
        "1.0-X",
        "",
        None,
    ]


def test_names_and_tax_ids_are_normalized(spark):
    # These names and tax IDs are synthetic.
    assert apply(spark, name_letters, "string", ["Zé  d'Água-2", "商"]) == [
        "zedagua2",
        "",
    ]
    tax_ids = ["012.3-ab", "000.0/0", "--", "é", None]
    assert apply(spark, bare_tax_id, "string", tax_ids) == [
        "0123AB",
        None,
        None,
        None,
        None,
    ]


def test_group_elements_preserves_input_order(spark):
    arrays = [[5, 2, None, 8, 3, 4, None], [], None]
    grouped = apply(
        spark, lambda x: group_elements(x, lambda n: n % 2), "array<int>", arrays
    )
    assert grouped == [[[5, 3], [2, 8, 4], [None, None]], [], None]


def test_parse_json_strict_requires_a_single_complete_value(spark):
    texts = [
        " [1] ",
        "null",
        "",
        "1 2",
        "1, 2",
        "{}]",
        "{}, 0]",
        "[1",
        "{1: 2}",
        "01",
        "1.",
        None,
    ]
    parsed = apply(spark, lambda x: F.to_json(parse_json_strict(x)), "string", texts)
    assert parsed == ['["1"]', "null", *[None] * 10]
