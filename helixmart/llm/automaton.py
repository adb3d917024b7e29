"""One deterministic automaton for many byte patterns.

Patterns are compiled together by subset construction, and the result is
minimised to a table of transitions.  Numpy follows the table for thousands of
stretches of text at a time, so that a pass over the bytes costs the same for
one pattern as for fifty.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from re import _constants as ops
from re import _parser

import numpy as np

#: A long repetition behind other text counts as so many: the text before it is telling enough,
#: and exact counts would multiply the states.
REPEATS = 6
#: Bytes of a stretch; it goes on to the next byte that ends every match.
STRETCH_BYTES = 1024
#: With fewer stretches left than this, they are followed one by one.
FEW = 16


class _Patterns:
    """The states of all patterns, with byte moves and empty moves between them."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []
        self.start, self.ends = self._state(), []
        for pattern in patterns:
            parsed = _parser.parse(pattern)
            items, any_case = list(parsed), bool(parsed.state.flags & re.IGNORECASE)
            begin = self._add(items[:-1], self.start, any_case)
            self.ends.append(self._add(items[-1:], begin, any_case, closing=True, alone=len(items) == 1))

    def _state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def _add(self, parsed: Iterable, at: int, any_case: bool, closing: bool = False,
             alone: bool = False) -> int:
        """Append parsed items behind state ``at``; returns the state after them.

        A ``closing`` repetition ends as soon as it may: its stretch is known by then.
        """
        for op, value in parsed:
            if op is ops.SUBPATTERN:
                at = self._add(value[3], at, (any_case or bool(value[1] & re.IGNORECASE)) and not value[2] & re.IGNORECASE)
            elif op is ops.BRANCH:
                end = self._state()
                for branch in value[1]:
                    self.empty[self._add(branch, at, any_case)].append(end)
                at = end
            elif op is ops.MAX_REPEAT:
                least, most, body = value
                if least > REPEATS and not alone:
                    least, most = REPEATS, ops.MAXREPEAT
                if closing:
                    most = least
                for _ in range(least):
                    at = self._add(body, at, any_case)
                if most is ops.MAXREPEAT:
                    again = self._state()
                    self.empty[at].append(again)
                    self.empty[self._add(body, again, any_case)].append(again)
                    at = again
                else:
                    end = self._state()
                    for _ in range(most - least):
                        self.empty[at].append(end)
                        at = self._add(body, at, any_case)
                    self.empty[at].append(end)
                    at = end
            else:
                end = self._state()
                self.moves[at].append((_bytes_of(op, value, any_case), end))
                at = end
        return at

    def reach(self, states: Iterable[int]) -> frozenset[int]:
        """``states`` and all that empty moves lead to from them."""
        found = set(states)
        left = list(found)
        while left:
            new = set(self.empty[left.pop()]) - found
            found |= new
            left += new
        return frozenset(found)


def _bytes_of(op, value, any_case: bool) -> frozenset[int]:
    """The bytes that one literal or class stands for."""
    if op is ops.LITERAL:
        found = {value}
    elif op is ops.IN and value[0][0] is not ops.NEGATE:
        found = set()
        for kind, item in value:
            found |= set(range(item[0], item[1] + 1)) if kind is ops.RANGE else {item}
    else:
        raise ValueError(f"not supported in a pattern: {op}")
    text = bytes(found)
    return frozenset(text + text.lower() + text.upper() if any_case else text)


class Automaton:
    """Tells in which stretches of text which of some byte patterns occur.

    It may name a stretch where only the beginning of a long match stands, but
    it never misses one where a pattern matches as ``re.finditer`` would find it.
    """

    def __init__(self, patterns: Sequence[bytes]) -> None:
        nfa = _Patterns(patterns)
        # Bytes that no pattern tells apart share a column.
        sets = sorted({found for moves in nfa.moves for found, _ in moves}, key=sorted)
        signs = np.array([[b in found for found in sets] for b in range(256)])
        _, first, columns = np.unique(signs, axis=0, return_index=True, return_inverse=True)
        self.column = columns.reshape(-1).astype(np.int32)
        begin = nfa.reach([nfa.start])  # a match may begin at any byte
        known, rows, states = {begin: 0}, [], [begin]
        for state in states:  # grows while new sets of states are found
            row = []
            for byte in first:
                after = begin | nfa.reach({end for s in state for found, end in nfa.moves[s] if byte in found})
                if after not in known:
                    known[after] = len(states)
                    states.append(after)
                row.append(known[after])
            rows.append(row)
        found = np.array([sum(1 << n for n, end in enumerate(nfa.ends) if end in state) for state in states], np.int64)
        self._minimise(np.array(rows), found)

    def _minimise(self, table: np.ndarray, found: np.ndarray) -> None:
        """Merge states that no text tells apart; those where a pattern ends come last."""
        merged = np.unique(found, return_inverse=True)[1].reshape(-1)
        while True:
            _, first, finer = np.unique(np.column_stack([merged, merged[table]]), axis=0, return_index=True,
                                        return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == merged.max():
                break
            merged = finer
        width = table.shape[1]
        # Rows come in the order of what they find, so that nothing is found below ``ending``.
        self.table = (finer[table[first]] * width).astype(np.int32).reshape(-1)
        self.found = found[first]
        self.width, self.start = width, int(finer[0]) * width
        self.ending = int(np.searchsorted(self.found > 0, True)) * width
        resets = (self.table.reshape(-1, width) == self.start).all(axis=0)
        #: Bytes after which every match has ended, wherever the text began.
        self.resets = resets[self.column]

    def scan(self, text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow texts that lie end to end in ``text``, each from one of ``begins``.

        Returns start, end and found patterns (one bit each) of the stretches where some pattern ends.
        """
        size, begins = len(text), begins[begins < len(text)]
        may_start = np.concatenate([[True], self.resets[text[:-1]]])
        may_start[begins] = True
        cuts = np.flatnonzero(may_start)
        near = np.searchsorted(cuts, np.arange(0, size, STRETCH_BYTES))
        starts = np.unique(np.concatenate([begins, cuts[near[near < len(cuts)]]]))
        lengths = np.diff(np.append(starts, size))
        order = np.argsort(-lengths, kind="stable")
        at, lengths = starts[order], lengths[order]
        columns = self.column[text]
        state, hits = np.full(len(at), self.start, np.int32), np.zeros(len(at), np.int64)
        lasting = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
        for step, active in enumerate(lasting):
            if active < FEW:
                for n in range(active):
                    hits[n] |= self._follow(columns[at[n] + step:at[n] + lengths[n]], int(state[n]))
                break
            now = self.table[state[:active] + columns[at[:active] + step]]
            state = now
            if now.max() >= self.ending:
                ended = np.flatnonzero(now >= self.ending)
                hits[ended] |= self.found[now[ended] // self.width]
        some = np.flatnonzero(hits)
        return at[some], at[some] + lengths[some], hits[some]

    def _follow(self, columns: np.ndarray, state: int) -> int:
        table, ending, hits = memoryview(self.table), self.ending, 0
        for column in columns.tolist():
            state = table[state + column]
            if state >= ending:
                hits |= int(self.found[state // self.width])
        return hits
