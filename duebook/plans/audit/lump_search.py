"""Many-to-one matching of one installment's unmatched receipts.

This module is pickled by value and sent to workers, so it must stay self-contained.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate, combinations, product
from math import inf
from operator import or_

# A receipt is (cents, day); the day is None if it is undated.
Receipt = tuple[int, int | None]

# Rounding tolerance: receipts are rounded individually, but their lump sum is rounded only once.
ROUNDING_CENTS = 2

# With more payments than this, some subset sums to almost any amount, so matches are unreliable.
MAX_SUBSET_CANDIDATES = 32

_DATED, _NOT_AFTER_BOOKING, _RECENT = 1, 2, 4
_VALID_TIMING_FLAGS = (0, _DATED | _NOT_AFTER_BOOKING | _RECENT)


def assign_payments(
    payments: list[Receipt], statements: list[Receipt], max_fee: int, max_delay: int
) -> list[int | None]:
    """Return the index of the matching statement receipt for each payment, or None if unmatched.

    Both lists must be sorted by date, undated last. Exact sums are matched first, so a fee is only
    inferred when needed. Non-contiguous subsets of more than three payments are searched only once
    at most `MAX_SUBSET_CANDIDATES` payments remain unassigned.
    """
    assignments: list[int | None] = [None] * len(payments)
    unmatched_statements = dict(enumerate(statements))
    subset_searches = (
        [_find_best_subset]
        if len(payments) <= MAX_SUBSET_CANDIDATES
        else [_find_small_subset, _find_best_subset]
    )
    for search in (
        partial(_find_best_contiguous_range, max_fee=0),
        *subset_searches,
        partial(_find_best_contiguous_range, max_fee=max_fee),
    ):
        for statement_index, statement in list(unmatched_statements.items()):
            unassigned = [
                index
                for index, assignment in enumerate(assignments)
                if assignment is None
            ]
            if search is _find_best_subset and len(unassigned) > MAX_SUBSET_CANDIDATES:
                break
            for match_index in search(
                [payments[index] for index in unassigned], statement, max_delay
            ):
                assignments[unassigned[match_index]] = statement_index
                unmatched_statements.pop(statement_index, None)
    return assignments


def _find_best_contiguous_range(
    payments: list[Receipt], statement: Receipt, max_delay: int, max_fee: int
) -> range:
    """Find the contiguous payments that match the statement receipt with the smallest fee.

    For each end index, the best start is found by binary search over the preceding prefix sums.
    Returns an empty range if there is no match.
    """
    target_cents, booked = statement
    prefix_sums = [0, *accumulate(amount for amount, _ in payments)]
    starts: list[tuple[int, int]] = []
    best = (inf, inf, 0, 0)
    last_dated_end = 0
    last_delay = 0
    for end, (_, paid) in enumerate(payments, start=1):
        if paid is not None and booked is not None:
            last_dated_end, last_delay = end, booked - paid
        if last_dated_end < end or last_delay >= 0:
            insort(starts, (prefix_sums[end - 1], end - 1))
        insertion_point = bisect_right(starts, (prefix_sums[end] - target_cents, inf))
        for start_sum, start in starts[
            max(insertion_point - 1, 0) : insertion_point + 1
        ]:
            fee = prefix_sums[end] - start_sum - target_cents
            delay = last_delay if start < last_dated_end else 0
            # A statement receipt of 0 means the amount is missing, so do not infer a fee.
            is_fee = 0 < fee <= max_fee and target_cents != 0 and delay >= -max_delay
            if delay <= max_delay and (abs(fee) <= ROUNDING_CENTS or is_fee):
                best = min(best, (abs(fee), abs(delay), start, end))
    return range(*best[2:])


def _timing_flags(paid: int | None, booked: int | None, max_delay: int) -> int:
    if paid is None or booked is None:
        return 0
    is_recent = booked - paid <= max_delay
    return _DATED | _NOT_AFTER_BOOKING * (paid <= booked) | _RECENT * is_recent


def _find_small_subset(
    payments: list[Receipt], statement: Receipt, max_delay: int
) -> Sequence[int]:
    """Find up to three payments, from a list of any size, that sum to the statement receipt.

    The last payment is found by a hash lookup on the sum of the others. Returns an empty sequence
    if there is no match.
    """
    target_cents, booked = statement
    amounts = [amount for amount, _ in payments]
    indices = range(len(payments))
    payment_flags = [_timing_flags(paid, booked, max_delay) for _, paid in payments]
    complements = defaultdict(lambda: defaultdict(list))
    for index, error in product(indices, range(-ROUNDING_CENTS, ROUNDING_CENTS + 1)):
        complements[target_cents + error - amounts[index]][
            abs(error), payment_flags[index]
        ].append(index)

    best = (inf, inf, ())
    for size in range(3):
        for subset, total in zip(
            combinations(indices, size), map(sum, combinations(amounts, size))
        ):
            if total not in complements:
                continue
            flags = reduce(or_, (payment_flags[index] for index in subset), 0)
            for (abs_error, candidate_flags), candidates in complements[total].items():
                position = bisect_right(candidates, max(subset, default=-1))
                if (
                    position < len(candidates)
                    and flags | candidate_flags in _VALID_TIMING_FLAGS
                ):
                    best = min(best, (abs_error, size, (*subset, candidates[position])))
    return best[2]


def _find_best_subset(
    payments: list[Receipt], statement: Receipt, max_delay: int
) -> Sequence[int]:
    """Find the smallest subset of payments, contiguous or not, that sums to the statement receipt.

    Uses meet-in-the-middle: enumerate the subset sums of each half, then match them. Returns an
    empty sequence if there is no match.
    """
    target_cents, booked = statement
    get_flags = partial(_timing_flags, booked=booked, max_delay=max_delay)

    def enumerate_subset_sums(indices: range) -> dict[tuple[int, int], tuple[int, ...]]:
        smallest_subsets = {(0, 0): ()}
        for index in indices:
            amount, paid = payments[index]
            for (total, flags), subset in list(smallest_subsets.items()):
                key = (total + amount, flags | get_flags(paid))
                extended = (*subset, index)
                smallest_subsets[key] = min(
                    smallest_subsets.get(key, extended), extended, key=len
                )
        return smallest_subsets

    middle = len(payments) // 2
    left_sums = enumerate_subset_sums(range(middle))
    right_sums = enumerate_subset_sums(range(middle, len(payments)))
    probes = list(
        product(
            range(-ROUNDING_CENTS, ROUNDING_CENTS + 1),
            {flags for _, flags in right_sums},
        )
    )
    best = (inf, inf, ())
    for (total, flags), left_subset in left_sums.items():
        for error, right_flags in probes:
            right_subset = right_sums.get((target_cents + error - total, right_flags))
            has_valid_timing = flags | right_flags in _VALID_TIMING_FLAGS
            if (
                right_subset is not None
                and has_valid_timing
                and left_subset + right_subset
            ):
                best = min(
                    best,
                    (
                        abs(error),
                        len(left_subset + right_subset),
                        left_subset + right_subset,
                    ),
                )
    return best[2]
