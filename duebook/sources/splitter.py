"""Read a single JSON document in parallel across tasks.

Spark's built-in reader loads a whole document as one value in one task. This module splits the
file into byte ranges instead, so no task holds more than one range plus one record:

1. Summarize each range. A running sum per file gives the parser state at the start of the range.
2. Split each range into pieces: the *items* of the top-level object's containers, and the
   *frames* between those containers. A frame and the container after it form a *section*.
3. Parse every piece strictly. A file is well-formed if and only if all its pieces are, and each
   container's brackets and items agree on whether it is an array or an object.
4. Emit the items of the `data` section as records, using running counts for their positions.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName, as_column
from duebook.functions.variants import JSON_STRING, try_cast_variant
from duebook.operators.joins import broadcast_if_small
from duebook.operators.union import union_all
from duebook.sources import byte_ranges
from duebook.sources.envelopes import BAD_DATA, BAD_JSON, OK, with_parsed_json
from duebook.sources.landing import FILE_COLUMNS, Listing
from duebook.sources.scratch import materialize

RANGE_BYTES = 4 << 20
RECORD_LIMIT_BYTES = 128 << 20

_SEGMENT_KEY = ("file_id", "start", "section")


def split_files(
    listing: Listing,
    range_bytes: int = RANGE_BYTES,
    record_limit: int = RECORD_LIMIT_BYTES,
    record: ColumnOrName = "value",
) -> DataFrame:
    """Return one row per record with `FILE_COLUMNS`, `status`, `record_pos` and a variant `record`.

    `record` can be any expression over the parsed variant `value` and the original `text`. A file
    with no records, whether malformed or not, yields one row with a null position and record.
    Files and members other than `data` can be any size. A single record larger than `record_limit`
    cannot fit in a task and fails the job with an error that names its file.
    """
    files = listing.files
    start_states = files.selectExpr(
        "file_id", "path", "0L start", "false in_string", "0L depth"
    )
    if listing.largest > range_bytes:
        start_states = start_states.unionByName(
            _compute_range_start_states(files, range_bytes, listing.tasks)
        )
    split_ranges = partial(
        byte_ranges.cut_pieces, range_bytes=range_bytes, piece_limit=record_limit
    )
    pieces = start_states.repartition(listing.tasks).mapInArrow(
        split_ranges, byte_ranges.PIECE_SCHEMA
    )
    pieces = _classify_pieces(pieces).withColumn("record", as_column(record))
    pieces = materialize(pieces.drop("text", "value"))

    segments = materialize(_summarize_segments(pieces).join(files, "file_id"))
    has_records = (F.col("status") == OK) & F.col("is_data")
    max_ranges = listing.count + listing.total_bytes // range_bytes
    size_error = F.raise_error(
        F.format_string("record %d of %s is too large", "record_pos", "path")
    )
    records = (
        pieces.where(F.col("kind") == "value")
        .join(
            broadcast_if_small(segments.where(has_records), at_most=max_ranges),
            list(_SEGMENT_KEY),
        )
        .withColumn("record_pos", F.col("seq") + F.col("shift"))
        .withColumn(
            "record", F.when(F.col("outline"), size_error).otherwise(F.col("record"))
        )
        .select(*FILE_COLUMNS, "status", "record_pos", "record")
    )
    files_without_records = (
        segments.groupBy(*FILE_COLUMNS, "status")
        .agg(F.bool_or(has_records).alias("has_records"))
        .where(~F.col("has_records"))
    )
    return union_all([records, files_without_records.drop("has_records")])


def _compute_range_start_states(
    files: DataFrame, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Compute `in_string` and nesting `depth` at the start of each range after a file's first."""
    offsets = F.sequence(F.lit(0), F.col("size") - range_bytes - 1, F.lit(range_bytes))
    summaries = (
        files.where(F.col("size") > range_bytes)
        .select("file_id", "path", F.explode(offsets).alias("start"))
        .repartition(num_partitions)
        .mapInArrow(
            partial(byte_ranges.summarize, range_bytes=range_bytes),
            byte_ranges.SUMMARY_SCHEMA,
        )
    )
    # The window holds only one row per range: about 250,000 rows for a 1 TB file.
    running_window = Window.partitionBy("file_id").orderBy("start")
    quote_count = F.sum("quotes").over(running_window)
    starts_in_string = (quote_count - F.col("quotes")) % 2 == 1
    depth_delta = F.when(starts_in_string, F.col("rise_quoted")).otherwise(
        F.col("rise")
    )
    return summaries.withColumns(
        {"in_string": quote_count % 2 == 1, "rise": depth_delta}
    ).select(
        "file_id",
        "path",
        (F.col("start") + range_bytes).alias("start"),
        "in_string",
        F.sum("rise").over(running_window).alias("depth"),
    )


def _classify_pieces(pieces: DataFrame) -> DataFrame:
    """Parse each piece, adding its `kind`, its `value` and, for frames, the `data` member as text.

    To form complete JSON documents, frames get `[]` placeholders for the containers on either
    side, and object members are wrapped in braces.
    """
    lead, trail, text, value = map(F.col, ("lead", "trail", "text", "value"))
    is_frame = lead.isin("", "]", "}")
    is_member = text.rlike(rf"^{JSON_STRING}\s*+:")
    is_member = text.startswith('"') & is_member
    prefix = (
        F.when(lead == "", "")
        .when(is_frame, '{"":[]')
        .when(is_member, "{")
        .otherwise("")
    )
    suffix = (
        F.when(trail == "", "").when(is_frame, "[]}").when(is_member, "}").otherwise("")
    )
    frame = F.when(is_frame, try_cast_variant(value, "struct<data: variant>"))
    kind = (
        F.when(frame.isNotNull(), "frame")
        .when(is_frame | (trail == ""), "broken")
        .when(value.isNotNull(), F.when(is_member, "member").otherwise("value"))
        .when((text == "") & (lead != ",") & (trail != ","), "nothing")
        .otherwise("broken")
    )
    trimmed = pieces.withColumn("text", F.btrim(text.cast("string"), F.lit(" \t\r\n")))
    is_outline = F.col("outline") | F.col("skimmed")
    return with_parsed_json(trimmed, F.concat(prefix, text, suffix)).withColumns(
        {"kind": kind, "data": F.to_json(frame["data"]), "outline": is_outline}
    )


def _summarize_segments(pieces: DataFrame) -> DataFrame:
    """Return the file status and record position offset for each (range, section) segment.

    The windows hold one row per range and top-level container of a file, not one per record.
    """
    kind = F.col("kind")
    lead = F.col("lead")
    trail = F.col("trail")
    segment_stats = pieces.groupBy(*_SEGMENT_KEY).agg(
        F.count_if(kind == "frame").alias("frames"),
        F.count_if(kind == "value").alias("values"),
        F.min(F.when(kind == "value", F.col("seq"))).alias("first_value"),
        F.max("data").alias("data"),
        F.bool_or(kind == "broken").alias("broken"),
        F.bool_or((kind == "value") | (lead == "[") | (trail == "]")).alias("as_array"),
        F.bool_or((kind == "member") | (lead == "{") | (trail == "}")).alias(
            "as_object"
        ),
    )
    file_window = Window.partitionBy("file_id")
    section_window = Window.partitionBy("file_id", "section_no")
    has_mixed_types = F.bool_or("as_array").over(section_window) & F.bool_or(
        "as_object"
    ).over(section_window)
    preceding_count = F.sum("values").over(section_window.orderBy("start")) - F.col(
        "values"
    )
    data_section_no = F.when(F.isnotnull("data"), F.col("section_no"))
    status = (
        F.when(F.bool_or("broken").over(file_window), BAD_JSON)
        .when(~F.col("data").isin("[]", "null"), BAD_DATA)
        .when(
            F.bool_or(F.col("is_data") & F.col("as_object")).over(file_window), BAD_DATA
        )
        .otherwise(OK)
    )
    last_data = F.max_by("data", data_section_no).over(file_window)
    is_data = last_data.eqNullSafe("[]") & (
        F.max(data_section_no).over(file_window) == F.col("section_no")
    )
    return (
        segment_stats.withColumn(
            "section_no", F.sum("frames").over(file_window.orderBy("start", "section"))
        )
        .withColumns(
            {
                "broken": F.col("broken") | has_mixed_types,
                "shift": preceding_count - F.col("first_value"),
                "data": last_data,
                "is_data": is_data,
            }
        )
        .select(
            *_SEGMENT_KEY,
            "shift",
            status.alias("status"),
            (F.col("is_data") & (F.col("values") > 0)).alias("is_data"),
        )
    )
