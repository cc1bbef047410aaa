"""Budget allocation across sources, first as real-valued targets and then as whole blocks."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess until no share exceeds its cap.

    Any budget beyond the combined caps is left unallocated.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            budget * weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


def sainte_lague(
    votes: Sequence[Fraction], seats: int, limits: Sequence[int]
) -> list[int]:
    """Apportion seats by the Sainte-Laguë method (divisors 1, 3, 5, ...) with per-party limits.

    Ties go to the lower party index. Seats for all quotients above a conservative divisor are
    assigned up front, so the runtime is independent of the seat count. Increasing ``seats`` never
    reduces a party's allocation.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    seats_per_vote = max(seats - Fraction(len(votes), 2), 0) / total_votes
    allocated = [
        min(math.ceil(v * seats_per_vote - Fraction(1, 2)), limit)
        for v, limit in zip(votes, limits)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocated[party] + 1), party

    heap = sorted(make_heap_entry(party) for party, count in enumerate(votes) if count)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        if allocated[party] < limits[party]:
            allocated[party] += 1
            remaining_seats -= 1
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


def compute_cumulative_quotas(
    votes: Sequence[Fraction], seats: int, limits: Sequence[int], num_shards: int
) -> list[tuple[int, ...]]:
    """Return each party's cumulative seat counts across equal-sized shards.

    Apportioning the running total prevents per-shard rounding errors from accumulating.
    """
    cumulative_seats = (
        sainte_lague(votes, seats * (shard + 1) // num_shards, limits)
        for shard in range(num_shards)
    )
    return list(zip(*cumulative_seats))
