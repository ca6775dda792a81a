"""Plan a packing of pieces into sequences from the number of pieces per length.

The plan never sees the pieces themselves: with a capacity of 4096 there are
at most 4096 different lengths, whatever the size of the corpus. Large
lengths are packed by linear grouping: the pieces, sorted by length, are cut
into groups of equal cardinality, each group's lengths are rounded up to its
largest, and the best combinations of these few lengths are found by a linear
program with column generation. The actual pieces then take the places of
their group; what they leave free, and the small pieces, are filled best fit,
longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np


def best_combination(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size to put into one sequence so that their worth is greatest."""
    most = capacity // int(sizes.min())
    value = np.zeros((most + 1, capacity + 1))
    choice = np.full((most + 1, capacity + 1), -1)
    for k in range(1, most + 1):
        value[k] = value[k - 1]
        for i, (size, w) in enumerate(zip(sizes.tolist(), worth.tolist())):
            candidate = value[k - 1][: capacity + 1 - size] + w
            better = candidate > value[k][size:] + 1e-12
            value[k][size:][better] = candidate[better]
            choice[k][size:][better] = i
    taken = np.zeros(len(sizes))
    k, room = most, capacity
    while k > 0:
        if (i := choice[k][room]) >= 0:
            taken[i] += 1
            room -= int(sizes[i])
        k -= 1
    return taken


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Whole multiples of combinations that use the demand almost up, from the linear program's optimum."""
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(60 * len(sizes)):
        amount = np.linalg.solve(basis, demand)
        column = best_combination(sizes, worth := np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if column @ worth <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    amount = np.floor(np.linalg.solve(basis, demand) + 1e-9)
    return [(int(n), basis[:, i].round().astype(int)) for i, n in enumerate(amount) if n >= 1]


class Plan:
    """Places for pieces that are sorted by length, longest first.

    Each rule covers a run of positions in that order: piece ``first + i``
    goes to sequence ``sequence + i // each``, behind ``i % each`` pieces of
    its own length, from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 48, small: int | None = None) -> None:
        self.capacity = capacity
        self.rules: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        self.lengths = np.array(sorted(counts, reverse=True), np.int64)
        self.ends = np.cumsum([counts[int(x)] for x in self.lengths])
        self.free: list[tuple[int, int, int]] = []
        small = capacity // 8 if small is None else small
        whole = int(self.ends[0]) if len(self.ends) and self.lengths[0] == capacity else 0
        if whole:
            self.rules.append((0, 0, 0, 1))
            self.sequences = whole
        large = int(self.ends[self.lengths > small][-1]) if (self.lengths > small).any() else 0
        left = self.group(whole, large, groups) if large - whole >= 4 * groups else [(whole, large)]
        for first, last in [*left, (large, int(self.ends[-1]) if len(self.ends) else 0)]:
            while first < last:
                end = min(last, self.run_end(first))
                self.best_fit(first, end - first, self.length(first))
                first = end

    def length(self, position: int) -> int:
        return int(self.lengths[np.searchsorted(self.ends, position, "right")])

    def run_end(self, position: int) -> int:
        """Where the run of pieces as long as the one at ``position`` ends."""
        return int(self.ends[np.searchsorted(self.ends, position, "right")])

    def group(self, first: int, last: int, groups: int) -> list[tuple[int, int]]:
        """Place the pieces ``first`` to ``last`` by linear grouping; returns the runs left over."""
        cuts = np.unique(np.linspace(first, last, groups + 1).astype(np.int64))
        sizes = np.array([self.length(int(x)) for x in cuts[:-1]])
        sizes, same = np.unique(-sizes, return_index=True)
        starts = cuts[same]
        ends = np.append(starts[1:], last)
        at = starts.copy()
        for times, combination in combinations(-sizes, (ends - starts).astype(float), self.capacity):
            slots = [g for g, n in enumerate(combination) for _ in range(n)]
            begins = []
            for g in slots:
                begins.append(int(at[g]))
                at[g] += times
            done = 0
            while done < times:
                step = min([times - done, *(self.run_end(b + done) - b - done for b in begins)])
                offset = 0
                for b in begins:
                    self.rules.append((b + done, self.sequences + done, offset, 1))
                    offset += self.length(b + done)
                insort(self.free, (self.capacity - offset, self.sequences + done, step))
                done += step
            self.sequences += times
        return [(int(a), int(b)) for a, b in zip(at, ends) if a < b]

    def best_fit(self, first: int, count: int, length: int) -> None:
        """Place ``count`` pieces of one length, each where the least room stays free."""
        while count:
            at = bisect_left(self.free, (length, -1, -1))
            if at < len(self.free):
                room, sequence, run = self.free.pop(at)
            else:
                room, sequence, run = self.capacity, self.sequences, -(-count // (self.capacity // length))
                self.sequences += run
            each = min(room // length, count)
            used = min(run, count // each)
            self.rules.append((first, sequence, self.capacity - room, each))
            first, count = first + each * used, count - each * used
            if room > each * length:
                insort(self.free, (room - each * length, sequence, used))
            if run > used:
                insort(self.free, (room, sequence + used, run - used))

    def places(self, positions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of each piece, given its position and length."""
        first, sequence, offset, each = np.array(sorted(self.rules), np.int64).reshape(-1, 4).T
        rule = np.searchsorted(first, positions, "right") - 1
        step = positions - first[rule]
        return sequence[rule] + step // each[rule], offset[rule] + step % each[rule] * lengths
