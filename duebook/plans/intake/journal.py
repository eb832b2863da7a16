"""Track a ledger's processed deliveries so that incremental loads do not reparse their files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.schema import DELIVERY_KEY
from duebook.sinks.published import KeyedTable
from duebook.sources.landing import Listing

_SCHEMA = """run_no bigint, delivery_id bigint, outcome string, file_count bigint,
    record_count bigint, bad_records bigint, received_at timestamp, report string, state bigint"""


class DeliveryJournal(KeyedTable):
    """Stores each delivery's latest outcome, `report` folder and file fingerprint (`state`)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DELIVERY_KEY, _SCHEMA)

    def split(self, listing: Listing) -> tuple[Listing | None, DataFrame]:
        """Return the pending files, if any, and the recorded outcomes of the other deliveries.

        Loading resumes at the first delivery with a new, modified or missing file. All later
        deliveries are replayed, so that a late or corrected delivery never overwrites a newer one.
        """
        delivery_key = F.array(*DELIVERY_KEY)
        join_key = [*DELIVERY_KEY, "state"]
        outcomes = (
            _compute_delivery_states(listing)
            .join(self.read(), join_key, "left")
            .drop("state")
        )
        first_pending = (
            outcomes.where(F.isnull("outcome")).agg(F.min(delivery_key)).first()[0]
        )
        if first_pending is None:
            return None, outcomes
        is_pending = delivery_key >= F.lit(first_pending).cast("array<long>")
        pending = listing.where(is_pending)
        file_stats = pending.files.agg(
            F.count("*"), F.sum("size"), F.max("size")
        ).first()
        pending = replace(
            pending, **dict(zip(("count", "total_bytes", "largest"), file_stats))
        )
        return pending, outcomes.where(~is_pending)

    def record(self, outcomes: DataFrame, listing: Listing) -> None:
        """Record the listed deliveries after their commit. A crash in between causes a replay."""
        self.write(outcomes.join(_compute_delivery_states(listing), list(DELIVERY_KEY)))


def _compute_delivery_states(listing: Listing) -> DataFrame:
    return listing.files.groupBy(*DELIVERY_KEY).agg(F.bit_xor("state").alias("state"))
