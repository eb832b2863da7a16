"""Point-in-time URL filtering against block and allow lists, as of each capture's fetch time.

A list is a changelog of *entries*: `list_name`, `rule`, `action` and `effective_at`. A rule is a
domain, which also matches its subdomains, with an optional path prefix matched on whole segments:
`example.com/ads` matches `www.example.com/ads/1` but not `example.com/adsl`. A `block` or `allow`
action applies from `effective_at` until that list's next entry for the rule; `remove` only ends
the previous action.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.columns import evaluate_once, null_as_false
from duebook.llm.corpus import row_struct
from duebook.operators.joins import skew_join, prefilter_by_keys
from duebook.operators.running import running_min, with_running_aggregates
from duebook.sources.scratch import materialize

# In ascending order of precedence, for breaking ties.
ACTIONS = ("remove", "allow", "block")

_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/?#]*+\]|[^:/?#\s]*+)[^/?#]*+([^?#]*+)"
)
_DAWN, _END_OF_TIME = -(1 << 62), 1 << 62


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info, port or trailing dot; null if there is none."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit(".")), F.lit("")
    )


def _host_labels(url: Column) -> Column:
    return F.split(url_host(url), r"\.")


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.rtrim(F.regexp_extract(url, _URL, 2)), "/"), "")


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build rule validity intervals: list_name, rule, action, valid_from, valid_to (exclusive).

    A null bound is unbounded, so an entry without a date applies from the beginning. If entries
    share a list, rule and timestamp, the strictest action is used. Entries without a host or a
    known action are ignored.
    """
    rule = F.col("rule").cast("string")
    actions = F.lit(list(ACTIONS))
    changes = (
        entries.where(url_host(rule).isNotNull() & F.col("action").isin(*ACTIONS))
        .groupBy(
            F.col("list_name").cast("string").alias("list_name"),
            _format_rule(_host_labels(rule), _path_segments(rule)).alias("rule"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(
            F.max_by("action", F.array_position(actions, F.col("action"))).alias(
                "action"
            )
        )
    )
    next_change = running_min("valid_from", include_own=False)
    latest_first = [F.desc_nulls_last("valid_from")]
    intervals = with_running_aggregates(
        changes, ["list_name", "rule"], latest_first, valid_to=next_change
    )
    return intervals.where(F.col("action") != "remove").select(
        "list_name", "rule", "action", "valid_from", "valid_to"
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, bin_size: timedelta = timedelta(days=7)
) -> DataFrame:
    """Add `blocked` and the applied rule's `list_name`, `rule` and `action` to each capture.

    Captures have a `url` and a `fetched_at`. Among the matching rules active at that time, the
    longest domain takes precedence, then the longest path, then `block`, then the first list by
    name. A capture with a null `fetched_at` is evaluated against the lists' final state. A capture
    with no matching rule or no host is not blocked. Duplicate rows are preserved, input columns
    with the same names as the new ones are replaced, and empty input gives empty output.

    `bin_size` only affects the query plan: a capture is joined only to the intervals that overlap
    its time bin.
    """
    flagged = _apply_rules(captures, entries, bin_size)
    added_cols = ("blocked", "list_name", "rule", "action")
    input_cols = (
        F.col("row")[c].alias(c)
        for c in captures.columns
        if c.lower() not in added_cols
    )
    return flagged.select(*input_cols, *added_cols)


def drop_blocked(
    captures: DataFrame, entries: DataFrame, bin_size: timedelta = timedelta(days=7)
) -> DataFrame:
    """Drop the captures that `flag_blocked_captures` marks as blocked; keep the rest unchanged."""
    return (
        _apply_rules(captures, entries, bin_size)
        .where(~F.col("blocked"))
        .select("row.*")
    )


def _apply_rules(
    captures: DataFrame, entries: DataFrame, bin_size: timedelta
) -> DataFrame:
    fetched_at = _to_micros("fetched_at", _END_OF_TIME - 1).alias("at")
    df = captures.select(row_struct(), F.col("url").cast("string"), fetched_at)
    intervals = materialize(
        build_validity_intervals(entries).select(
            "list_name",
            "rule",
            "action",
            _to_micros("valid_from", _DAWN).alias("first"),
            (_to_micros("valid_to", _END_OF_TIME) - 1).alias("last"),
            F.size(_host_labels(F.col("rule"))).alias("labels"),
            F.size(_path_segments(F.col("rule"))).alias("segments"),
        )
    )
    active_rules = _join_as_of(_explode_rule_keys(df, intervals), intervals, bin_size)
    precedence = F.struct(
        -F.col("labels"), -F.col("segments"), F.col("action") != "block", "list_name"
    )
    best_match = F.min_by(F.struct("list_name", "rule", "action"), precedence).alias(
        "deciding"
    )
    decisions = (
        active_rules.groupBy("url", "at")
        .agg(best_match)
        .select("url", "at", "deciding.*")
    )
    is_blocked = null_as_false(F.col("action") == "block")
    return skew_join(df, decisions, ["url", "at"]).withColumn("blocked", is_blocked)


def _to_micros(col_name: str, default: int) -> Column:
    return F.coalesce(F.unix_micros(F.col(col_name).cast("timestamp")), F.lit(default))


def _explode_rule_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into candidate rule keys, up to the rules' max domain and path depth."""
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()

    def build_keys(labels: Column, segments: Column) -> Column:
        def build_domain_keys(num_labels: Column) -> Column:
            depths = F.sequence(F.lit(0), F.size(segments))
            domain = F.slice(labels, -num_labels, num_labels)
            return F.transform(
                depths, lambda depth: _format_rule(domain, F.slice(segments, 1, depth))
            )

        label_counts = F.sequence(
            F.lit(1), F.least(F.size(labels), F.lit(max_labels or 1))
        )
        return F.when(
            labels.isNotNull(), F.flatten(F.transform(label_counts, build_domain_keys))
        )

    url = F.col("url")
    path_prefix = F.slice(_path_segments(url), 1, max_segments or 0)
    candidates = evaluate_once(
        _host_labels(url),
        lambda labels: evaluate_once(
            path_prefix, lambda path: build_keys(labels, path)
        ),
    )
    keys = captures.select("url", "at", F.explode(candidates).alias("rule"))
    return materialize(prefilter_by_keys(keys, intervals.select("rule")))


def _join_as_of(
    keys: DataFrame, intervals: DataFrame, bin_size: timedelta
) -> DataFrame:
    """Range-join keys to the intervals containing their timestamp. Binning also splits hot keys."""
    bin_micros = bin_size // timedelta(microseconds=1)
    keys = keys.withColumn("period", F.col("at") - F.pmod("at", F.lit(bin_micros)))
    binned_intervals = skew_join(
        intervals, keys.select("rule", "period").distinct(), ["rule"], "inner"
    )
    overlaps_bin = (F.col("first") < F.col("period") + bin_micros) & (
        F.col("last") >= F.col("period")
    )
    joined = skew_join(
        keys, binned_intervals.where(overlaps_bin), ["rule", "period"], "inner"
    )
    return joined.where(F.col("at").between(F.col("first"), F.col("last")))
