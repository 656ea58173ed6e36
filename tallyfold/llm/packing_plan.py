"""Plan sequence packing from a histogram of chunk lengths.

The plan depends only on the histogram, which has at most ``capacity`` entries. Planning cost is
therefore independent of the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

Lengths = tuple[int, ...]


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths`` and the number of sequences (``repeats``) that use it."""

    lengths: Lengths
    repeats: int


class _PieceInventory:
    """Counts of unpacked chunks, with a hash index for subset-sum lookups.

    ``_longest[size, total]`` lists the lengths that can be the longest of ``size`` chunks summing
    to ``total``; the rest are found recursively with ``size - 1``. Entries are built lazily, and
    a length is permanently pruned from an entry once it has no combinations left.
    """

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = {
            length: count for length, count in sorted(counts.items()) if count
        }
        self._longest: dict[tuple[int, int], dict[int, None]] = {}

    def supply(self, lengths: Lengths) -> int:
        """Return how many copies of this combination the remaining chunks can form."""
        return min(
            self.counts.get(length, 0) // need
            for length, need in Counter(lengths).items()
        )

    def take(self, lengths: Lengths) -> PackingPattern:
        """Remove as many copies of this combination as possible and return them as a pattern."""
        repeats = self.supply(lengths)
        for length in lengths:
            self.counts[length] -= repeats
        for length in set(lengths):
            if not self.counts[length]:
                del self.counts[length]
        return PackingPattern(lengths, repeats)

    def _combinations(self, size: int, total: int) -> Iterator[Lengths]:
        """Yield combinations of ``size`` available lengths that sum to ``total``.

        The most balanced combinations come first, to conserve short chunks.
        """
        if size == 1:
            if total in self.counts:
                yield (total,)
            return
        if (size, total) not in self._longest:
            candidates = (
                length for length in self.counts if total / size <= length < total
            )
            self._longest[size, total] = dict.fromkeys(candidates)
        entry = self._longest[size, total]
        for longest in list(entry):
            rest = None
            if longest in self.counts:
                for rest in self._combinations(size - 1, total - longest):
                    yield (longest, *rest)
            if rest is None:
                del entry[longest]

    def complete(self, prefix: Lengths, gap: int) -> Lengths | None:
        """Extend ``prefix`` with up to three chunks that fill ``gap`` exactly, or return None."""
        if not gap:
            return prefix
        candidates = (
            prefix + rest
            for size in (1, 2, 3)
            for rest in self._combinations(size, gap)
        )
        return next(filter(self.supply, candidates), None)

    def longest_fitting(self, prefix: Lengths, gap: int) -> int:
        """Return the longest available length that can extend ``prefix``, or 0 if none fits."""
        candidates = (length for length in reversed(self.counts) if length <= gap)
        return next(
            (length for length in candidates if self.supply((*prefix, length))), 0
        )


def _pack_exact_fits(
    counts: Mapping[int, int], capacity: int, bulky: float
) -> tuple[list[PackingPattern], Counter]:
    """Return the patterns that fill a sequence exactly and the counts of leftover chunks.

    Each sequence starts with a prefix of the longest remaining chunks. A chunk longer than
    ``bulky`` is added whenever it fits, since it is hard to place later. A shorter one is added
    only if it leaves a gap that is easy to fill. Prefixes that cannot be completed are left over.
    """
    inventory = _PieceInventory(counts)
    exact_fits = []
    residuals = Counter()
    while inventory.counts:
        prefix, gap = (), capacity
        while length := inventory.longest_fitting(prefix, gap):
            if prefix and length <= bulky and gap <= 2.5 * length:
                break
            prefix, gap = (*prefix, length), gap - length
        if lengths := inventory.complete(prefix, gap):
            exact_fits.append(inventory.take(lengths))
        else:
            repeats = inventory.take(prefix).repeats
            for length in prefix:
                residuals[length] += repeats
    return exact_fits, residuals


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks longest first, placing each in the fullest sequence that can hold it."""
    bins: list[tuple[int, Lengths, int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            free, packed, num_bins = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            per_bin = min(free // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                bins,
                (free - per_bin * length, packed + (length,) * per_bin, num_filled),
            )
            if packed and num_filled < num_bins:
                insort(bins, (free, packed, num_bins - num_filled))
            remaining -= per_bin * num_filled
    return [PackingPattern(lengths, repeats) for _, lengths, repeats in bins]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack every chunk once: exact fits first, then best fit for the rest.

    Exact fits can exhaust the short chunks needed to fill the gaps next to long ones. How quickly
    depends on the length distribution, so several ``bulky`` thresholds are tried and the plan
    with the fewest sequences is returned.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    plans_by_size = {}
    for divisor in (1, 3, 4, 8, capacity):
        exact_fits, residuals = _pack_exact_fits(
            counts, capacity, bulky=capacity / divisor
        )
        plan = exact_fits + best_fit_decreasing(residuals, capacity)
        plans_by_size.setdefault(sum(repeats for _, repeats in plan), plan)
        if lower_bound in plans_by_size:
            break
    return plans_by_size[min(plans_by_size)]
