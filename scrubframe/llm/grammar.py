"""Re-Pair grammar compression of token ids: frequent pairs become new symbols, until none is left.

Every pass counts the pairs of neighbouring symbols, gives frequent ones a symbol of their own and
replaces their occurrences; where two overlap, the more frequent one wins and the other waits. Passes
go on until no pair occurs often enough to pay for its rule. The rules and the length each one expands
to allow any range of ids to be read without expanding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A rule is stored as three numbers and each use of it saves one.
LEAST_USES = 4


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each size, laid end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class Grammar:
    """`symbols` below `terminals` are ids; symbol `terminals + r` stands for the pair `rules[r]`.

    `expanded[r]` is the number of ids that rule `r` stands for.
    """

    terminals: int
    rules: np.ndarray
    expanded: np.ndarray
    symbols: np.ndarray

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), dtype=np.int64)
        at = np.flatnonzero(symbols >= self.terminals)
        out[at] = self.expanded[symbols[at] - self.terminals]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for. The lengths say where each half of a rule goes."""
        lengths = self.lengths(symbols)
        out, place = np.zeros(lengths.sum(), dtype="<u4"), np.cumsum(lengths) - lengths
        while len(symbols):
            is_id = symbols < self.terminals
            out[place[is_id]] = symbols[is_id]
            pairs, place = self.rules[symbols[~is_id] - self.terminals], place[~is_id]
            symbols = pairs.T.ravel()
            place = np.concatenate([place, place + self.lengths(pairs[:, 0])])
        return out

    def ends(self) -> np.ndarray:
        """Where each symbol's ids end in the text."""
        return np.cumsum(self.lengths(self.symbols))

    def ids(self, start: int = 0, stop: int | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Ids at positions `start` to `stop` of the text; only the symbols that cover them are expanded."""
        ends = self.ends() if ends is None else ends
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        before = int(ends[first - 1]) if first else 0
        return self.expand(self.symbols[first:last])[start - before : stop - before]


def _by_pair(pair: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and their ascending positions, equal pairs side by side."""
    bits = int(at[-1]).bit_length()
    if int(pair.max()).bit_length() + bits < 64:  # both fit one number, which sorts faster than an index
        both = np.sort(pair << bits | at)
        return both >> bits, both & ((1 << bits) - 1)
    order = np.argsort(pair, kind="stable")
    return pair[order], at[order]


def _every_second(at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Marks positions to leave out where a pair overlaps itself, as in a run of one symbol."""
    left_out = np.zeros(len(at), dtype=bool)
    follows = np.flatnonzero((at[1:] == at[:-1] + 1) & (group[1:] == group[:-1])) + 1
    # Such positions are few: number them within each stretch, and leave out the first, third and so on.
    begins = np.diff(follows, prepend=-1) != 1
    place = np.arange(len(follows))
    left_out[follows[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]] = True
    return left_out


def compress(ids: np.ndarray, terminals: int, end_id: int, least_uses: int = LEAST_USES) -> Grammar:
    """Build a grammar for `ids` (all below `terminals`). No rule holds an `end_id`."""
    x, rules, expanded = ids.astype(np.int64), [], [np.zeros(0, np.int64)]
    lengths = np.ones(terminals, dtype=np.int64)
    # Positions whose pair may still be frequent. A pair found rare stays rare, as pairs only get fewer.
    open_ = np.ones(len(x), dtype=bool)
    while True:
        open_[-1:] = False
        at = np.flatnonzero(open_)
        at = at[(x[at] != end_id) & (x[at + 1] != end_id)]
        open_[:] = False
        if len(at) < least_uses:
            break
        pair, at = _by_pair(x[at] * len(lengths) + x[at + 1], at)
        starts = np.concatenate([[0], np.flatnonzero(pair[1:] != pair[:-1]) + 1])
        sizes = np.diff(starts, append=len(pair))
        often = sizes >= least_uses
        at, pair, sizes = at[np.repeat(often, sizes)], pair[starts[often]], sizes[often]
        group = np.repeat(np.arange(len(pair)), sizes)
        alone = ~_every_second(at, group)
        uses = np.bincount(group[alone], minlength=len(pair))
        frequent = (uses >= least_uses)[group]
        open_[at[frequent]] = True
        at, group = at[frequent & alone], group[frequent & alone]
        # Of overlapping pairs the more frequent one is replaced, so the most frequent of all always is.
        rank = np.empty(len(pair), dtype=np.int32)
        rank[np.argsort(uses, kind="stable")] = np.arange(1, len(pair) + 1)
        weight, mine = np.zeros(len(x) + 2, dtype=np.int32), rank[group]
        weight[at + 1] = mine
        chosen = (mine > weight[at]) & (mine > weight[at + 2])
        at, group = at[chosen], group[chosen]
        kept = np.flatnonzero(np.bincount(group, minlength=len(pair)) >= least_uses)
        if not len(kept):
            break
        symbol = np.full(len(pair), -1, dtype=np.int64)
        symbol[kept] = len(lengths) + np.arange(len(kept))
        new = symbol[group]
        at, new = at[new >= 0], new[new >= 0]
        made = np.stack(np.divmod(pair[kept], len(lengths)), axis=1)
        rules.append(made)
        expanded.append(lengths[made].sum(axis=1))
        lengths = np.concatenate([lengths, expanded[-1]])
        x[at] = new
        open_[at] = True
        open_[np.maximum(at - 1, 0)] = True
        left = np.ones(len(x), dtype=bool)
        left[at + 1] = False
        # The symbol before a replaced pair may itself have been joined away; then its own pair's symbol precedes.
        open_[np.maximum(at - 2, 0)] |= ~left[np.maximum(at - 1, 0)]
        x, open_ = x[left], open_[left]
    return Grammar(terminals, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), np.concatenate(expanded), x)
