"""Select the latest state of the feeds. Each run resends an installment's full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName, all_not_null
from duebook.operators.latest import keep_last_per_key
from duebook.schema import INSTALLMENT_KEY

ARRIVAL_ORDER = ("run_no", "record_id")


def get_latest_records(feed: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `columns` from each installment's latest record, skipping keys that contain nulls."""
    records = feed.where(all_not_null(INSTALLMENT_KEY))
    return keep_last_per_key(
        records.select(*INSTALLMENT_KEY, *ARRIVAL_ORDER, *columns),
        INSTALLMENT_KEY,
        ARRIVAL_ORDER,
    )


def select_receipt_fields(*fields: str) -> Column:
    """Prune `receipts` to the given fields, so that bank movements are never read or shuffled."""
    return F.arrays_zip(
        *(F.col(f"receipts.{field}").alias(field) for field in fields)
    ).alias("receipts")


def get_latest_with_receipts(
    installments: DataFrame,
    payments: DataFrame,
    columns: list[str],
    receipt_fields: list[str],
) -> DataFrame:
    """Left join each installment's latest `columns` to its latest receipts' `receipt_fields`."""
    latest_installments = get_latest_records(installments, *columns).drop(
        *ARRIVAL_ORDER
    )
    latest_payments = get_latest_records(
        payments, select_receipt_fields(*receipt_fields)
    ).drop(*ARRIVAL_ORDER)
    return latest_installments.join(latest_payments, list(INSTALLMENT_KEY), "left")
