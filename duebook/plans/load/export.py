"""Export the ledger to CSV for use in spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.digests import with_digests
from duebook.functions.text import fold
from duebook.schema import BUSINESS_COLUMNS, INSTALLMENT_KEY, PORTUGUESE_NAMES
from duebook.sinks.spreadsheet import ROWS_PER_FILE, read_csv, write_csv
from duebook.sources.scratch import create_work_folder
from duebook.sources.tables import read_ledger

EXPORT_COLUMNS = (
    "ledger_id",
    "row_key",
    "row_hash",
    *BUSINESS_COLUMNS,
    "updated_at",
    "inserted_at",
)


def sort_for_export(ledger: DataFrame) -> DataFrame:
    """Sort by category key, nulls first, then by `ledger_id` so skewed keys can span partitions."""
    return ledger.orderBy(
        *INSTALLMENT_KEY, "cost_center_id", fold("category_id"), "ledger_id"
    )


def export_csv(
    ledger: DataFrame,
    path: str,
    portuguese: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the full sorted ledger to a new directory and return a lazy read of the output."""
    df = sort_for_export(ledger)
    if "row_key" not in ledger.columns:
        df = with_digests(df)
    df = df.select(*EXPORT_COLUMNS).withColumnsRenamed(
        PORTUGUESE_NAMES if portuguese else {}
    )
    write_csv(df, path, rows_per_file)
    return read_csv(ledger.sparkSession, path, df.schema)


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ledger to CSV and read it back with each row's line number."""
    exported = export_csv(
        read_ledger(spark, data_dir), f"{create_work_folder(spark, 'export')}/ledger"
    )
    return exported.select("ledger_id", "line_no", *EXPORT_COLUMNS[1:])
