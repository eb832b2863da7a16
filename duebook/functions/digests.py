"""The two SHA-256 digests used for upserts and change detection.

The digests are persisted, so their input format must stay stable: values are joined by an
unescaped `|`, and nulls become empty strings, except in a few columns where they are omitted along
with their separator. Changing the format would make every existing ledger row look new or changed.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.schema import BUSINESS_COLUMNS, CATEGORY_KEY, INSTALLMENT_KEY

DIGEST_COLUMNS = ("row_key", "row_hash")


def _concat_columns(columns: Iterable[str], skipped_if_null: Collection[str]) -> Column:
    string_exprs = (
        (
            f"string({name})"
            if name in skipped_if_null
            else f"coalesce(string({name}), '')"
        )
        for name in columns
    )
    return F.expr(f"concat_ws('|', {', '.join(string_exprs)})")


def digest(columns: Iterable[str], skipped_if_null: Collection[str] = ()) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated column values."""
    return F.sha2(_concat_columns(columns, skipped_if_null), 256)


def key_text() -> Column:
    """Return the unhashed `row_key`, which is equally unique but short and sorts by bill."""
    return _concat_columns(CATEGORY_KEY, skipped_if_null=INSTALLMENT_KEY)


def row_key() -> Column:
    """Hash the key columns that identify a ledger row."""
    return digest(CATEGORY_KEY, skipped_if_null=INSTALLMENT_KEY)


def row_hash() -> Column:
    """Hash a ledger row's business columns for change detection."""
    return digest(BUSINESS_COLUMNS, skipped_if_null=("company_id", "settled_date"))


def with_digests(df: DataFrame) -> DataFrame:
    return df.withColumns({"row_key": row_key(), "row_hash": row_hash()})
