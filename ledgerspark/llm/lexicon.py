"""A minimal acyclic transducer: a word list whose shared endings are stored once, with a number for each word.

The automaton lies in a few flat arrays, so that executors map one file into memory and look up many
words at once. The outputs along a word's path add up to its place in the sorted list.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np


def compile_lexicon(entries: dict[bytes, np.ndarray], folder: str) -> str:
    """Write the transducer from non-empty words to id sequences to a new file in ``folder``; return its path."""
    words = sorted(entries)
    states: list[tuple[bool, tuple]] = []
    known: dict[tuple[bool, tuple], int] = {}

    def settle(node: list) -> int:
        """The number of the state that accepts the same endings as a finished node."""
        state = (node[0], tuple(node[1]))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    path: list[list] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(node)))
        path += [[False, []] for _ in word[shared:]]
        if word:
            path[-1][0] = True
        last = word
    root = settle(path[0])

    size, keys, targets, outputs = [], [], [], []
    for number, (final, edges) in enumerate(states):
        passed = int(final)
        for byte, target in edges:
            keys.append(number << 8 | byte)
            targets.append(target)
            outputs.append(passed)
            passed += size[target]
        size.append(passed)
    ids = [np.asarray(entries[w], np.int64) for w in words]
    parts = [np.array([root]), np.array([final for final, _ in states]), np.array(keys), np.array(targets), np.array(outputs),
             np.cumsum([0, *map(len, ids)]), np.concatenate([*ids, np.empty(0, np.int64)])]
    file = Path(folder) / "lexicon.npy"
    np.save(file, np.concatenate([[len(parts), *map(len, parts)], *parts]).astype(np.int64))
    return str(file)


class Lexicon:
    """The transducer in a file that :func:`compile_lexicon` wrote, mapped into memory."""

    def __init__(self, file: str):
        data = np.load(file, mmap_mode="r")
        cuts = np.cumsum([1 + data[0], *data[1:1 + data[0]]])
        root, self._final, self._keys, self._targets, self._outputs, self.offsets, self.ids = (
            data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        self._root = int(root[0])

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The places of many byte spans in the sorted word list; -1 for those it lacks."""
        place = np.zeros(len(starts), np.int64)
        state = np.full(len(starts), self._root)
        live = np.arange(len(starts)) if len(self._keys) else np.empty(0, np.int64)
        dead = np.ones(len(starts), bool)
        step = 0
        while len(live):
            at = starts[live] + step
            done = at == ends[live]
            dead[live[done]] = self._final[state[live[done]]] == 0
            live, at = live[~done], at[~done]
            keys = state[live] << 8 | data[at]
            edge = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            found = self._keys[edge] == keys
            live, edge = live[found], edge[found]
            place[live] += self._outputs[edge]
            state[live] = self._targets[edge]
            step += 1
        place[dead] = -1
        return place
