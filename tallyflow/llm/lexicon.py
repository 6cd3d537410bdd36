"""A minimal acyclic transducer that maps words to their token ids.

Words share prefixes and suffixes in one automaton. Its transitions carry
numbers whose sum along a word's path is the word's rank among all words, and
that rank finds the word's ids. The whole is one array, so a worker can map the
file into memory and share its pages with others.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Build the automaton of ``entries`` (word to token ids) as one flat int64 array."""
    words = sorted(w for w in entries if w)
    registry: dict[tuple, int] = {}
    # A finished state: (is a word's end, ((byte, next state), ...)); sizes counts the words below.
    states: list[tuple] = []
    sizes: list[int] = []

    def finish(final: bool, arcs: list) -> int:
        state = (final, tuple(arcs))
        if state not in registry:
            registry[state] = len(states)
            states.append(state)
            sizes.append(final + sum(sizes[to] for _, to in arcs))
        return registry[state]

    path: list[list] = [[False, []]]      # open states along the last word added
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(final, arcs)))
        path += [[False, []] for _ in word[shared:]]
        if word:
            path[-1][0] = True
        last = word
    root = finish(*path[0])
    arcs = []
    for at, (final, out) in enumerate(states):
        before = int(final)
        for byte, to in out:
            arcs.append((at << 8 | byte, to, before))
            before += sizes[to]
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    head = np.array([root, len(states), len(table), len(words)], np.int64)
    return np.concatenate([head, [s[0] for s in states], *table.T, ends,
                           np.array([i for x in ids for i in x], np.int64)]).astype(np.int64).tobytes()


class Lexicon:
    """A compiled lexicon, read in place from a memory-mapped file."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int64, "r")
        self.root, states, arcs, words = (int(x) for x in data[:4])
        cuts = np.cumsum([4, states, arcs, arcs, arcs, words + 1])
        self.final, self.arcs, self.to, self.before, self.ends = (
            data[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        self.ids = data[cuts[-1]:]

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """Token ids of each word, None for words not in the lexicon; all words walk together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, rank = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        live, step = np.flatnonzero(lengths) if len(self.arcs) else np.zeros(0, np.int64), 0
        found = np.zeros(len(words), bool)
        while len(live):
            wanted = state[live] << 8 | text[starts[live] + step]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            ok = self.arcs[at] == wanted
            live, at = live[ok], at[ok]
            state[live], step = self.to[at], step + 1
            rank[live] += self.before[at]
            over = lengths[live] == step
            ended = live[over]
            found[ended] = self.final[state[ended]] == 1
            live = live[~over]
        return [self.ids[self.ends[r]:self.ends[r + 1]] if f else None
                for f, r in zip(found.tolist(), rank.tolist())]
