import random
from datetime import UTC, datetime, timedelta

from duebook.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.samples import table, with_conflicting_columns
from tests.support import assert_same_rows, rows_of


def day(offset: float | None) -> datetime | None:
    return (
        None if offset is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(offset)
    )


def entries(spark, rows):
    schema = "list_name string, rule string, action string, effective_at timestamp"
    return table(spark, [(*row[:3], day(row[3])) for row in rows], schema)


def make_captures_df(spark, rows):
    indexed_rows = [
        (n, url, day(fetch_day)) for n, (url, fetch_day, *_) in enumerate(rows)
    ]
    return with_conflicting_columns(
        table(spark, indexed_rows, "n long, url string, fetched_at timestamp")
    )


BLOCKLIST_LOG = [
    ("ads", "Ads.example", "block", 10),
    ("ads", "ads.example", "block", 10),
    ("ads", "ads.example", "remove", 20),
    ("ads", "https://ads.example/", "block", 30),
    ("ads", "ads.example", "remove", 30),
    (None, "ads.example/open/data", "allow", None),
    ("ads", None, "block", 1),
    ("ads", "good.example", None, 1),
]


def test_builds_validity_intervals_from_log_entries(spark):
    expected = [
        ("ads", "ads.example", "block", day(10), day(20)),
        ("ads", "ads.example", "block", day(30), None),
        (None, "ads.example/open/data", "allow", None, None),
    ]
    intervals_df = build_validity_intervals(entries(spark, BLOCKLIST_LOG))
    assert_same_rows(
        intervals_df, (dict(zip(intervals_df.columns, row)) for row in expected)
    )


def test_handles_interval_boundaries_and_edge_case_captures(spark):
    cases = [
        *(
            ("http://ads.example", fetch_day, blocked)
            for fetch_day, blocked in [(9.99, False), (10, True), (20, False)]
        ),
        *[("http://ads.example", None, True)] * 2,
        ("HTTPS://me:pw@WWW.Ads.Example.:8080/a?b#c", 15, True),
        ("ads.example:80/open/database", 15, True),
        ("http://ads.example//open/data/1?x", 15, False),
        ("http://" + "a." * 20_000 + "ads.example" + "/b" * 20_000, 15, True),
        *[
            ("http://ads.example@good.example/", 15, False),
            ("http://loads.example", 15, False),
        ],
        *[
            ("http://good.example/?to=a@ads.example", 15, False),
            ("http://[::1]:80/", 15, False),
        ],
        *[(None, 15, False), ("", None, False), ("/ads.example", 15, False)],
    ]
    captures_df = make_captures_df(spark, cases)
    log_df = entries(spark, BLOCKLIST_LOG)
    actual = rows_of(flag_blocked_captures(captures_df, log_df).orderBy("n"))
    assert [(row["blocked"], row["at"]) for row in actual] == [
        (blocked, "mine") for *_, blocked in cases
    ]
    allowed_rows = (row for row in rows_of(captures_df) if not cases[row["n"]][2])
    assert_same_rows(drop_blocked(captures_df, log_df), allowed_rows)


def test_random_histories_match_log_replay(spark, as_if_large):
    rng = random.Random(0)
    rules = [
        host + path
        for host in ("x.org", "a.x.org", "y.org")
        for path in ("", "/p", "/p/q")
    ]
    log = [
        (rng.choice("AB"), rng.choice(rules), rng.choice(ACTIONS), rng.randint(0, 40))
        for _ in range(120)
    ]
    captures = [
        (rng.choice(["", "w."]) + rng.choice(rules), n % 50 - 3) for n in range(600)
    ]

    def resolve_rule(url: str, fetch_day: int) -> tuple:
        sorted_log = sorted(log, key=lambda entry: (entry[3], ACTIONS.index(entry[2])))
        state = {
            (name, rule): action
            for name, rule, action, effective_day in sorted_log
            if effective_day <= fetch_day
        }
        active = [
            (*key, a) for key, a in state.items() if a != "remove" and key[1] in url
        ]
        candidates = [
            (-r.count("."), -r.count("/"), a != "block", n, (n, r, a))
            for n, r, a in active
        ]
        return min(candidates)[-1] if candidates else (None, None, None)

    result_df = flag_blocked_captures(
        make_captures_df(spark, captures), entries(spark, log)
    ).orderBy("n")
    actual = [
        (row["list_name"], row["rule"], row["action"]) for row in rows_of(result_df)
    ]
    assert actual == [resolve_rule(*capture) for capture in captures]


def test_empty_inputs(spark):
    assert (
        drop_blocked(
            make_captures_df(spark, [("a.org", 1)]), entries(spark, [])
        ).count()
        == 1
    )
    assert (
        rows_of(
            flag_blocked_captures(
                make_captures_df(spark, []), entries(spark, BLOCKLIST_LOG)
            )
        )
        == []
    )
