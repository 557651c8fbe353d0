"""Build a packing plan from a length histogram: which length patterns to use, and how often.

Repeat counts are fitted by non-negative least squares (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021). Runtime and plan size depend on the sequence
capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

PackingPattern = tuple[int, ...]
PackingPlan = Counter[PackingPattern]

# Longer sequences have too many patterns, so the fit uses at most this many evenly spaced lengths.
_MAX_FITTED_LENGTHS = 4096
_PASSES, _STEPS = 12, 40


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return patterns and repeat counts that use exactly ``histogram[n]`` chunks of each length ``n``.

    The sequence capacity is ``len(histogram) - 1`` tokens. Fitted repeat counts are rounded and
    capped by the available chunks, and any remaining chunks are packed with a best-fit heuristic.
    """
    remaining = np.array(histogram, np.int64)
    remaining[0] = 0
    stride = -(-(len(remaining) - 1) // _MAX_FITTED_LENGTHS)
    patterns, repeats = fit_repeat_counts(
        enumerate_full_patterns(remaining[::stride] > 0), remaining[::stride]
    )
    plan = PackingPlan()
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        _apply_pattern(
            plan,
            remaining,
            (stride * patterns[index]).tolist(),
            int(repeats[index] + 0.5),
        )
    while remaining.any():
        _apply_pattern(
            plan, remaining, _find_best_fit(remaining.copy()), remaining.max()
        )
    return plan


def schedule(
    plan: PackingPlan, phase_histograms: np.ndarray
) -> Iterator[tuple[PackingPattern, int]]:
    """Split ``plan`` into ``(pattern, repeats)`` runs, each in a phase where its chunks are available.

    ``phase_histograms`` holds one length histogram per phase. In each phase, every pattern gets its
    fair share before any gets more, so no single pattern exhausts a length that others need.
    """
    available = np.zeros_like(phase_histograms[0])
    pending = PackingPlan(dict(sorted(plan.items(), reverse=True)))
    for phase, histogram in enumerate(phase_histograms):
        available += histogram
        phase_plan = PackingPlan()
        for n_shares in (len(phase_histograms) - phase, 1):
            for pattern, repeats in (pending - phase_plan).items():
                _apply_pattern(phase_plan, available, pattern, -(-repeats // n_shares))
        pending -= phase_plan
        yield from phase_plan.items()


def enumerate_full_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return all zero-padded combinations of up to three present lengths that exactly fill a sequence."""
    capacity = len(is_present) - 1
    is_usable = np.append(True, is_present[1:])
    patterns = []
    for shortest in np.flatnonzero(is_usable[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        middle = middle[is_usable[middle] & is_usable[capacity - shortest - middle]]
        lengths = [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        patterns.append(np.stack(lengths, axis=1, dtype=np.int32))
    return np.concatenate(patterns)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``histogram`` by least squares and return the patterns with positive counts, and those counts.

    Each pass adds the patterns that reduce the error fastest to the active set, refits the set and
    drops patterns whose count is zero. The fit need not converge: best-fit packing handles the rest.
    """
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    for _ in range(_PASSES):
        residual = _compute_residual(patterns[active], repeats, histogram)
        gains = sum(residual[lengths] for lengths in patterns.T)
        gains[active] = 0
        # Add only the best pattern for each longest length, to keep the new patterns diverse.
        max_gains = np.zeros(len(histogram))
        np.maximum.at(max_gains, patterns[:, 0], gains)
        candidates = np.flatnonzero((gains > 0) & (gains == max_gains[patterns[:, 0]]))
        selected = candidates[np.unique(patterns[candidates, 0], return_index=True)[1]]
        active = np.append(active, selected)
        repeats = _refine_repeat_counts(
            patterns[active], np.append(repeats, np.zeros(len(selected))), histogram
        )
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns[active], repeats


def _refine_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling steps by a per-pattern curvature bound."""
    length_counts = np.bincount(patterns.ravel(), patterns.ravel() > 0, len(histogram))
    curvature = length_counts[patterns].sum(axis=1)
    prev_repeats = repeats
    for step in range(_STEPS):
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
        gains = _compute_residual(patterns, lookahead, histogram)[patterns].sum(axis=1)
        prev_repeats = repeats
        repeats = np.maximum(lookahead + gains / curvature, 0)
    return repeats


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    used = np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
    )
    return np.append(0.0, (histogram - used)[1:])


def _apply_pattern(
    plan: PackingPlan, remaining: np.ndarray, lengths: Sequence[int], max_repeats: int
) -> None:
    """Add a pattern to ``plan`` up to ``max_repeats`` times, deducting its chunks from ``remaining`` in place."""
    required = Counter(length for length in lengths if length)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in required.items()),
        )
    )
    if repeats:
        plan[tuple(sorted(required.elements(), reverse=True))] += repeats
        for length, count in required.items():
            remaining[length] -= count * repeats


def _find_best_fit(remaining: np.ndarray) -> list[int]:
    """Greedily pick lengths for one sequence: the longest, then one or two that fill it, else another long one."""
    lengths, free_space = [], len(remaining) - 1
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        selected = candidates[-1]
        if lengths and selected < free_space:
            has_complement = remaining[free_space - candidates] > (
                2 * candidates == free_space
            )
            leaves_space = candidates <= free_space - 2 * candidates[0]
            if has_complement.any():
                # Prefer the most balanced pair, saving short chunks for gaps that nothing else can fill.
                selected = candidates[has_complement & (2 * candidates >= free_space)][
                    0
                ]
            elif leaves_space.any():
                selected = candidates[leaves_space][-1]
        lengths.append(int(selected))
        remaining[selected] -= 1
        free_space -= selected
    return lengths
