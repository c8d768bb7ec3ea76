"""A packing plan for a histogram of lengths, by a configuration linear program.

A configuration is a set of lengths that fits into one sequence. The program asks how often to
use each so that all pieces are covered by the fewest sequences. Multiplicative weights solve it:
lengths that are covered less than the rest weigh more, and each step adds the configuration that
is worth most at these weights, found by a knapsack dynamic program over the capacity. The result
is rounded to whole sequences, and what that leaves over is packed best fit, longest first. If
packing everything that way takes fewer sequences, as it may with few different lengths, that holds.

The work depends on the capacity and the number of steps, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

#: Steps of the multiplicative weights, and how strongly coverage moves the weights.
STEPS, RATE = 200, 8.0


def best_configuration(worth: np.ndarray, lengths: np.ndarray, capacity: int) -> Counter:
    """The lengths, with repeats, that are worth most together within ``capacity``."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        k = fitting[room]
        best[room] = best[room - 1]
        if k:
            total = best[room - lengths[:k]] + worth[:k]
            i = int(total.argmax())
            if total[i] > best[room]:
                best[room], chosen[room] = total[i], i
    found: Counter = Counter()
    room = capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            found[int(lengths[chosen[room]])] += 1
            room -= int(lengths[chosen[room]])
    return found


def fractional_plan(counts: np.ndarray, steps: int = STEPS) -> dict[tuple, float]:
    """How often to use each configuration: ((length, copies), ...) with its share of the sequences.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is the capacity.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    number = counts[lengths].astype(float)
    covered = np.zeros(len(lengths))
    plan: Counter = Counter()
    step = max(1.0, (lengths * number).sum() / capacity / steps)
    for _ in range(2 * steps):
        rest = np.flatnonzero(covered < 1)  # a step covers a length wholly, or is a full one
        if not len(rest):
            break
        weights = np.exp(RATE * (covered[rest].min() - covered[rest])) * lengths[rest]
        config = best_configuration(weights, lengths[rest], capacity)
        at = np.searchsorted(lengths, list(config))
        copies = np.array(list(config.values()), float)
        size = max(min(1.0, step), min(step, float(((1 - covered[at]) * number[at] / copies).min())))
        covered[at] += size * copies / number[at] + 1e-12
        plan[tuple(sorted(config.items(), reverse=True))] += size
    return dict(plan)


def _best_fit(left: np.ndarray) -> Counter:
    """Configurations for the pieces ``left``: the longest first, each where the least room stays.

    Sequences with the same content are handled together, so the work doesn't grow with the counts.
    """
    capacity = len(left) - 1
    by_room: list[list[tuple[tuple, int]]] = [[] for _ in range(capacity + 1)]  # (content, sequences)
    used = np.zeros(capacity + 1, bool)
    for length in map(int, np.flatnonzero(left)[::-1]):
        todo = int(left[length])
        while todo:
            fits = np.flatnonzero(used[length:])
            room = length + int(fits[0]) if len(fits) else capacity
            content, there = by_room[room].pop() if len(fits) else ((), todo)
            each = min(todo, room // length)
            taken = min(there, todo // each)
            if len(fits) and there > taken:
                by_room[room].append((content, there - taken))
            used[room] = bool(by_room[room])
            after = room - each * length
            by_room[after].append(((*content, (length, each)), taken))
            used[after] = True
            todo -= taken * each
    return sum((Counter({content: n}) for groups in by_room for content, n in groups), Counter())


def whole_plan(counts: np.ndarray, steps: int = STEPS) -> list[tuple[tuple, int]]:
    """Configurations with the number of sequences that use each; together they hold every piece once."""
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    plan: Counter = Counter()
    if left[capacity]:
        plan[((capacity, 1),)] += int(left[capacity])
        left[capacity] = 0
    fractional = fractional_plan(left, steps)
    fill = lambda config: sum(n * copies for n, copies in config)
    for config, share in sorted(fractional.items(), key=lambda x: (-fill(x[0]), -x[1], x[0])):
        whole = int(share) - (fill(config) < capacity)  # what is left over fills gaps better than a loose sequence
        times = min(whole, *(int(left[n]) // copies for n, copies in config))
        if times > 0:
            plan[config] += times
            for n, copies in config:
                left[n] -= times * copies
    plan.update(_best_fit(left))
    plain = _best_fit(counts.astype(np.int64))
    return sorted(min(plan, plain, key=lambda p: sum(p.values())).items())
