"""Split single-document feed files into a table of records that can be read in parallel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.variants import try_cast_variant, parse_whole_number
from duebook.sources.landing import Listing, list_feed_files, unpack_archive
from duebook.sources.scratch import create_work_folder, write_and_read
from duebook.sources.splitter import RANGE_BYTES, split_files
from duebook.sources.tables import read_balanced


def split_to_table(
    listing: Listing, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Write the records of all well-formed files to a new table, with company and bill ids."""
    id_paths = ("$.company.id", "$.companyId", "$.billReceivableId", "$.billId")
    summary = F.struct(
        F.col("text").alias("record_json"),
        F.array(
            *(F.try_variant_get("value", id_path, "string") for id_path in id_paths)
        ).alias("ids"),
        F.array_size(
            F.map_keys(try_cast_variant("value", "map<string, variant>"))
        ).alias("field_count"),
    )

    def extract_id(statement_index: int, default_index: int) -> Column:
        index = F.when(F.col("feed") == "statements", statement_index).otherwise(
            default_index
        )
        return parse_whole_number(F.get("record.ids", index))

    records = (
        split_files(listing, range_bytes, record=summary)
        .where(F.isnotnull("record_pos"))
        .select(
            "file_id",
            "record_pos",
            "feed",
            "record.record_json",
            extract_id(0, 1).alias("company_id"),
            extract_id(2, 3).alias("bill_id"),
            "record.field_count",
        )
    )
    return write_and_read(records, path)


def envelope_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record of every well-formed archived file, numbered in file order."""
    folder = create_work_folder(spark, "split")
    locations = unpack_archive(read_balanced(spark, data_dir, "feed_files"), folder)
    return split_to_table(list_feed_files(spark, locations), f"{folder}/records")
