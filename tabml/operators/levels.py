"""Levels of things of which only differences are known, by least squares."""

from __future__ import annotations

import numpy as np


def linked_levels(count: int, links: list[tuple[int, int, int, float]]) -> list[float | None]:
    """Levels of 0 to ``count`` - 1, the first one being 0, that fit all links best.

    A link (a, b, n, total) stands for n observed differences level b - level a that add up to total. Things that no
    chain of links joins to the first have no level.
    """
    pull, sums = np.zeros((count, count)), np.zeros(count)
    for a, b, n, total in links:
        if a != b:
            pull[a, b] += n
            pull[b, a] += n
            sums[a] -= total
            sums[b] += total
    reached, border = set(), {0} if count else set()
    while border:
        reached |= border
        border = {int(b) for a in border for b in np.flatnonzero(pull[a])} - reached
    free = sorted(reached - {0})
    levels: list[float | None] = [0.0 if i == 0 else None for i in range(count)]
    if free:
        balance = np.diag(pull.sum(axis=1)) - pull
        for i, level in zip(free, np.linalg.solve(balance[np.ix_(free, free)], sums[free]), strict=True):
            levels[i] = float(level)
    return levels
