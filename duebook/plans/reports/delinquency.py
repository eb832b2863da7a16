"""Delinquency reports: roll rates between bands and eventual default probabilities."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null, evaluate_once
from duebook.functions.dates import epoch_month_to_date, to_epoch_month
from duebook.functions.money import null_as_zero, total
from duebook.plans.reports.measures import LEDGER_DATE, is_open
from duebook.schema import BILL_KEY
from duebook.sources.scratch import materialize
from duebook.sources.tables import read_ledger

# Maximum days overdue for each band. A bill beyond the last band is in default.
DELINQUENCY_BANDS = {"current": 0, "late_30": 30, "late_60": 60, "late_90": 90}
DEFAULT = "default"
CLOSED = "closed"


def count_transitions(ledger: DataFrame, as_of: date = LEDGER_DATE) -> DataFrame:
    """Count bill transitions from `from_state` to `to_state` between month ends, per company.

    Rows with a null `to_state` hold the count and `balance` of bills in `from_state` at the last
    month end. Each bill is pre-aggregated to its earliest due date per payoff month, so the array
    collected per bill is bounded by the number of months.
    """
    last_month = to_epoch_month(F.date_add(F.lit(as_of), 1)) - 1
    payoff_month = F.when(is_open(), last_month + 1).otherwise(
        to_epoch_month("settled_date")
    )
    bills = (
        ledger.where(all_not_null([*BILL_KEY, "issue_date", "due_date"]))
        .groupBy(*BILL_KEY, payoff_month.alias("paid_in"))
        .agg(
            F.min("due_date").alias("due"),
            F.min(to_epoch_month("issue_date")).alias("first_month"),
            F.sum(F.when(is_open(), F.col("balance_allocated"))).alias("balance"),
        )
        .groupBy(*BILL_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("due", "paid_in"))).alias("dues"),
            F.min("first_month").alias("first_month"),
            total("balance").alias("balance"),
        )
        .where(F.col("first_month") <= last_month)
    )

    def compute_days_overdue(month: Column) -> Column:
        oldest_unpaid = F.get(F.filter("dues", lambda row: row["paid_in"] > month), 0)
        return F.datediff(F.last_day(epoch_month_to_date(month)), oldest_unpaid["due"])

    def classify_state(days_overdue: Column) -> Column:
        state = F.when(days_overdue.isNull(), CLOSED)
        for band, max_days in DELINQUENCY_BANDS.items():
            state = state.when(days_overdue <= max_days, band)
        return state.otherwise(DEFAULT)

    def build_transitions(states: Column) -> Column:
        next_states = F.slice(states, 2, F.size(states))
        return F.arrays_zip(states.alias("from_state"), next_states.alias("to_state"))

    states = F.transform(
        F.transform(F.sequence("first_month", last_month), compute_days_overdue),
        classify_state,
    )
    return (
        bills.select(
            "company_id", "balance", F.inline(evaluate_once(states, build_transitions))
        )
        .where(F.col("from_state") != CLOSED)
        .groupBy("company_id", "from_state", "to_state")
        .agg(F.count("*").alias("moves"), total("balance").alias("balance"))
    )


def compute_transition_rates(transitions: DataFrame) -> DataFrame:
    """Convert `count_transitions` output to rates within each company and source state."""
    outgoing_total = F.sum("moves").over(Window.partitionBy("company_id", "from_state"))
    observed_transitions = transitions.where(F.isnotnull("to_state")).drop("balance")
    return observed_transitions.withColumn("rate", F.col("moves") / outgoing_total)


def compute_default_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute each state's probability of eventual default from `count_transitions` output.

    The counts are treated as a Markov chain and solved by state reduction: each band is eliminated
    by redistributing its incoming transitions to its successors (Grassmann, Taksar and Heyman,
    1985). The method is exact, non-iterative and subtraction-free, so a state with no path to
    default gets exactly 0. A band with no transitions to other states is treated as closed.
    """
    has_next_state = F.isnotnull("to_state")
    is_latest_state = F.isnull("to_state")
    targets = [*DELINQUENCY_BANDS, DEFAULT, CLOSED]
    states = transitions.groupBy("company_id", F.col("from_state").alias("state")).agg(
        F.bool_or(has_next_state).alias("has_moves"),
        null_as_zero(F.sum(F.when(is_latest_state, F.col("moves")))).alias(
            "bill_count"
        ),
        total(F.when(is_latest_state, F.col("balance"))).alias("balance"),
    )
    transition_matrix = transitions.groupBy("company_id").agg(
        *(
            F.expr(
                f"sum(IF(from_state = '{a}' AND to_state = '{b}', moves, 0D)) AS {a}_to_{b}"
            )
            for a in DELINQUENCY_BANDS
            for b in targets
        )
    )
    for band in DELINQUENCY_BANDS:
        targets.remove(band)
        transition_matrix = _eliminate_state(transition_matrix, band, targets)
    probability = F.create_map(
        *(
            part
            for band in DELINQUENCY_BANDS
            for part in (F.lit(band), F.col(f"{band}_to_{DEFAULT}"))
        ),
        *(F.lit(DEFAULT), F.lit(1.0)),
    )[F.col("state")]
    return (
        states.where("has_moves")
        .join(transition_matrix, "company_id")
        .select(
            "company_id",
            "state",
            probability.alias("default_chance"),
            "bill_count",
            "balance",
        )
        .withColumn("balance_at_risk", F.col("balance") * F.col("default_chance"))
    )


def _eliminate_state(
    transition_matrix: DataFrame, band: str, targets: list[str]
) -> DataFrame:
    outgoing_total = " + ".join(f"{band}_to_{target}" for target in targets)
    exit_probs = {
        f"{band}_to_{target}": F.coalesce(
            F.try_divide(f"{band}_to_{target}", F.expr(outgoing_total)),
            F.lit(float(target == CLOSED)),
        )
        for target in targets
    }
    update_exprs = (
        f"{source}_to_{target} + {source}_to_{band} * {band}_to_{target} AS {source}_to_{target}"
        for source in DELINQUENCY_BANDS
        for target in targets
        if source != band
    )
    return transition_matrix.withColumns(exit_probs).selectExpr(
        "company_id", *exit_probs, *update_exprs
    )


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's roll rates between delinquency bands from one month end to the next."""
    return compute_transition_rates(count_transitions(read_ledger(spark, data_dir)))


def eventual_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability of eventual default and the balance at risk for each band."""
    return compute_default_probabilities(
        materialize(count_transitions(read_ledger(spark, data_dir)))
    )
