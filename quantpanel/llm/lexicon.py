"""A minimal acyclic transducer from words to token ids, stored as flat arrays.

Words that end alike share their states. Every edge holds the number of words
that come before those it leads to, so the sum along a word's path is its place
in sorted order, and that place points to its ids. The arrays lie in one file that
workers map into memory, and many words are looked up at once, one byte of each
per step.
"""

from __future__ import annotations

import numpy as np

LONGEST = 48


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``words`` as the content of a lexicon file."""
    ordered = sorted(w for w in words if 0 < len(w) <= LONGEST)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    sizes: list[int] = []  # words that can be completed from a state

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        """The state with these edges; an equal one made before is shared."""
        signature = (final, tuple(edges))
        state = register.get(signature)
        if state is None:
            state = register[signature] = len(states)
            states.append(signature)
            sizes.append(final + sum(sizes[target] for _, target in edges))
        return state

    # One open state per byte of the current word; what the next word leaves behind is settled.
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    current = b""
    for word in [*ordered, b""]:
        shared = 0
        while shared < min(len(word), len(current)) and word[shared] == current[shared]:
            shared += 1
        while len(path) > shared + 1:
            final, edges = path.pop()
            path[-1][1].append((current[len(path) - 1], settle(final, edges)))
        for _ in word[shared:]:
            path.append((False, []))
        if word:
            path[-1] = (True, path[-1][1])
        current = word
    root = settle(*path[0])

    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(states):
        before = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
    ids = [words[w] for w in ordered]
    starts = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
    arrays = [keys, targets, skips, [final for final, _ in states], starts, [i for own in ids for i in own]]
    parts = [np.asarray(a, dtype="<i4") for a in arrays]
    head = np.array([root, *map(len, parts)], dtype="<i4")
    return b"".join(p.tobytes() for p in [head, *parts])


class Lexicon:
    """A lexicon file mapped into memory."""

    def __init__(self, path: str):
        whole = np.memmap(path, dtype="<i4", mode="r").view(np.ndarray)
        self.root = int(whole[0])
        cuts = np.cumsum([7, *whole[1:7]])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = (
            whole[a:b] for a, b in zip(cuts, cuts[1:])
        )

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, or -1."""
        place = np.full(len(words), -1, dtype=np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        at = np.flatnonzero((lengths > 0) & (lengths <= LONGEST))
        if not len(at) or not len(self.keys):
            return place
        letters = np.array(words, dtype=f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
        state, skipped = np.full(len(at), self.root, dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        for step in range(LONGEST):
            wanted = state << 8 | letters[at, step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            there = self.keys[edge] == wanted
            at, edge = at[there], edge[there]
            state, skipped = self.targets[edge].astype(np.int64), skipped[there] + self.skips[edge]
            ended = lengths[at] == step + 1
            done = ended & (self.final[state] > 0)
            place[at[done]] = skipped[done]
            at, state, skipped = at[~ended], state[~ended], skipped[~ended]
            if not len(at):
                break
        return place

    def ids_at(self, places: np.ndarray) -> list[bytes]:
        """The ids of the words at these places, each as little-endian 32-bit numbers."""
        ids = memoryview(self.ids)
        return [ids[a:b].tobytes() for a, b in zip(self.starts[places].tolist(), self.starts[places + 1].tolist())]


__all__ = ["LONGEST", "Lexicon", "compile_lexicon"]
