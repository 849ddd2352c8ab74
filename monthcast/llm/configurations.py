"""The configuration linear program (LP) for bin packing, solved over a histogram of item lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The LP minimises the number of sequences while
covering the demand for every length. Its size depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Configuration = tuple[int, ...]

# Prices are initialised to length ** exponent, which reserves short items for gaps that nothing else can fill.
_PRICE_EXPONENTS = (1.02, 1.05, 1.15)
# Fraction by which a length's price decays over the course of covering its full demand.
_PRICE_DECAY = 0.01
# Maximum fraction of a length's demand that one step may cover.
_STEP_SIZE = 0.5
# Configurations within this relative tolerance of the best value are used before the knapsack is solved again.
_TOLERANCE = 0.01


def plan_configurations(
    demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, such that ``demand`` is met exactly for every length."""
    if not all(0 < length <= capacity for length in demand):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    covers = (
        solve_fractional_cover(demand, capacity, exponent)
        for exponent in _PRICE_EXPONENTS
    )
    return min(
        (_round_cover(cover, demand, capacity) for cover in covers), key=Counter.total
    )


def solve_fractional_cover(
    demand: Mapping[int, int], capacity: int, price_exponent: float
) -> dict[Configuration, float]:
    """Compute a fractional cover with the multiplicative weights method of Garg and Könemann.

    Each length has a price. Each step uses the highest-value configurations, then decays the prices of their lengths
    according to the fraction of demand covered. The price of a fully covered length drops to zero.
    """
    remaining, amounts = dict(demand), Counter()
    prices = [
        length ** price_exponent if demand.get(length) else 0.0
        for length in range(capacity + 1)
    ]
    while any(prices):
        for lengths, min_value in _find_best_configurations(np.array(prices)):
            current_prices = [prices[length] for length in lengths]
            if not all(current_prices) or sum(current_prices) < min_value:
                continue
            length_counts = Counter(lengths)
            amount = min(
                min(remaining[length], _STEP_SIZE * demand[length]) / count
                for length, count in length_counts.items()
            )
            amounts[lengths] += amount
            for length, count in length_counts.items():
                remaining[length] -= amount * count
                is_covered = remaining[length] <= 1e-12 * demand[length]
                prices[length] *= (
                    0
                    if is_covered
                    else (1 - _PRICE_DECAY) ** (amount * count / demand[length])
                )
    return amounts


def _find_best_configurations(
    prices: np.ndarray,
) -> Iterator[tuple[Configuration, float]]:
    """Yield the best configuration containing each length, if near-optimal, with the value threshold applied.

    A single unbounded knapsack solves this for all lengths, since it gives the best fill for any remaining capacity.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    last_added = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidates = best_values[:space] + prices[space:0:-1]
        prev_space = int(candidates.argmax())
        best_values[space], last_added[space] = (
            candidates[prev_space],
            space - prev_space,
        )

    values = np.where(prices > 0, prices + best_values[::-1], 0)
    min_value = values.max() * (1 - _TOLERANCE)
    for length in np.flatnonzero(values >= min_value)[::-1].tolist():
        lengths, space = [length], capacity - length
        while space:
            lengths.append(last_added[space])
            space -= last_added[space]
        yield tuple(
            sorted(
                (item_length for item_length in lengths if prices[item_length]),
                reverse=True,
            )
        ), min_value


def _round_cover(
    cover: Mapping[Configuration, float], demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Round a fractional cover to integer counts, fullest configurations first, capped by the remaining demand."""
    remaining, plan = Counter(demand), Counter()
    for lengths, amount in sorted(
        cover.items(), key=lambda entry: (-sum(entry[0]), -entry[1])
    ):
        length_counts = Counter(lengths)
        plan[lengths] = min(
            round(amount),
            *(remaining[length] // count for length, count in length_counts.items()),
        )
        remaining.subtract(
            {length: plan[lengths] * count for length, count in length_counts.items()}
        )
    return _pack_remainder_best_fit(+plan, remaining, capacity)


def _pack_remainder_best_fit(
    plan: Counter[Configuration], remaining: Counter[int], capacity: int
) -> Counter[Configuration]:
    """Pack the items left over after rounding into the plan using best-fit decreasing."""
    by_free_space = sorted((capacity - sum(lengths), lengths) for lengths in plan)
    for length in sorted(remaining.elements(), reverse=True):
        index, lengths = bisect_left(by_free_space, (length, ())), ()
        if index < len(by_free_space):
            _, lengths = by_free_space[index]
            plan[lengths] -= 1
            if not plan[lengths]:
                del by_free_space[index]
        new_lengths = tuple(sorted((*lengths, length), reverse=True))
        if not plan[new_lengths]:
            insort(by_free_space, (capacity - sum(new_lengths), new_lengths))
        plan[new_lengths] += 1
    return +plan
