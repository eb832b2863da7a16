"""Parse JSON and unwrap feed envelopes, `{"data": [record, ...]}`, that fit in a single variant."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.columns import evaluate_once, null_as_false
from duebook.functions.variants import parse_json_strict, try_cast_variant
from duebook.sources import outsized_json

cloudpickle.register_pickle_by_value(outsized_json)

OK = "ok"
BAD_JSON = "bad_json"
BAD_DATA = "bad_data"


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add a variant `value` column, null if and only if `text` is not a single valid JSON value.

    Only text rejected by the JVM parser falls back to Python. `outline` is true when the JSON is
    valid but too large for a variant, in which case its content is omitted.
    """
    fallback_type = pa.struct({"text": pa.string(), "outline": pa.bool_()})

    @F.arrow_udf("text string, outline boolean")
    def parse_fallback(rejected: pa.Array) -> pa.Array:
        results = (
            data and outsized_json.build_fallback_json(data) or None
            for data in rejected.to_pylist()
        )
        return pa.array(results, fallback_type)

    # Wrap the parse in a generator so the optimizer does not duplicate it in downstream operators.
    parsed_df = df.select(
        "*", F.explode(F.array(parse_json_strict(text))).alias("value")
    )
    fallback_df = parsed_df.withColumn(
        "_other", parse_fallback(F.when(F.isnull("value"), text.cast("binary")))
    )
    size_error = F.raise_error(
        F.lit("a well-formed JSON object has too many members to hold")
    )
    fallback = F.when(
        F.isnotnull("_other"), F.coalesce(parse_json_strict("_other.text"), size_error)
    )
    return fallback_df.withColumns(
        {
            "value": F.coalesce("value", fallback),
            "outline": null_as_false(F.col("_other.outline")),
        }
    ).drop("_other")


def extract_envelope(value: Column) -> Column:
    """Return a struct of a parsed document's `status` and `records` (null if no `data` array)."""

    def unpack(document: Column) -> Column:
        data = document["data"]

        def with_status(records: Column) -> Column:
            status = (
                F.when(document.isNull(), BAD_JSON)
                .when(
                    records.isNull() & data.isNotNull() & ~F.is_variant_null(data),
                    BAD_DATA,
                )
                .otherwise(OK)
            )
            return F.struct(status.alias("status"), records.alias("records"))

        return evaluate_once(try_cast_variant(data, "array<variant>"), with_status)

    return evaluate_once(try_cast_variant(value, "struct<data: variant>"), unpack)


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode each small file's `body` into rows of `status`, `record_pos` and variant `record`.

    A file with no records, valid or not, yields one row with null `record_pos` and `record`.
    """
    file_cols = [name for name in files_df.columns if name != "body"]
    return (
        with_parsed_json(files_df, F.col("body"))
        .select(*file_cols, F.inline(F.array(extract_envelope(F.col("value")))))
        .select(
            *file_cols,
            "status",
            F.posexplode_outer("records").alias("record_pos", "record")
        )
        .withColumn("record_pos", F.col("record_pos").cast("bigint"))
    )
