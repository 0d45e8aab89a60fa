"""Probabilistic automata inferred from example strings by merging compatible prefix-tree states.

The examples form a prefix tree whose nodes count how many strings pass and end
there. The busiest node first, each is merged into an earlier state when no
frequency of the two, nor of any pair of states reached from them by the same
characters, differs by more than a Hoeffding bound allows. What is left is a
small automaton with loops: the format that the examples share.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

# Characters that a string can hold at a place where no example has shown any.
ALPHABET = 96


class State:
    """How many strings reach a state and end there, and per character how many go on and to where."""

    __slots__ = ("total", "ends", "next")

    def __init__(self):
        self.total, self.ends, self.next = 0, 0, {}


def prefix_tree(strings: Iterable[str]) -> State:
    root = State()
    for string in strings:
        state = root
        state.total += 1
        for char in string:
            step = state.next.setdefault(char, [0, None])
            step[0] += 1
            if step[1] is None:
                step[1] = State()
            state = step[1]
            state.total += 1
        state.ends += 1
    return root


def _differ(a: int, n: int, b: int, m: int, width: float) -> bool:
    return abs(a / n - b / m) > width * (1 / math.sqrt(n) + 1 / math.sqrt(m))


def compatible(state: State, node: State, alpha: float) -> bool:
    """Whether all frequencies below ``node``, the top of a tree, could come from those of ``state``."""
    width = math.sqrt(0.5 * math.log(2 / alpha))
    pairs = [(state, node)]
    while pairs:
        a, b = pairs.pop()
        if _differ(a.ends, a.total, b.ends, b.total, width):
            return False
        for char in a.next.keys() | b.next.keys():
            to_a, to_b = a.next.get(char, (0, None)), b.next.get(char, (0, None))
            if _differ(to_a[0], a.total, to_b[0], b.total, width):
                return False
            if to_a[0] and to_b[0]:
                pairs.append((to_a[1], to_b[1]))
    return True


def _fold(state: State, node: State) -> None:
    """Add the counts of the tree below ``node`` to the automaton from ``state`` on."""
    pairs = [(state, node)]
    while pairs:
        a, b = pairs.pop()
        a.total += b.total
        a.ends += b.ends
        for char, (count, child) in b.next.items():
            if char in a.next:
                a.next[char][0] += count
                pairs.append((a.next[char][1], child))
            else:
                a.next[char] = [count, child]


class Automaton:
    """States as rows (strings that reach it, strings that end there, {character: (count, row to go on with)})."""

    def __init__(self, rows: list[tuple[int, int, dict[str, tuple[int, int]]]]):
        self.rows = rows
        # Per character its count in all states, and where its busiest step leads.
        self.overall: dict[str, tuple[int, int]] = {}
        busiest: dict[str, int] = {}
        for _, _, steps in rows:
            for char, (count, row) in steps.items():
                seen, to = self.overall.get(char, (0, row))
                if count > busiest.get(char, 0):
                    busiest[char], to = count, row
                self.overall[char] = (seen + count, to)
        self.steps = sum(count for count, _ in self.overall.values())

    def log_likelihood(self, string: str) -> float:
        """Natural logarithm of the probability of ``string``.

        A character that a state has never seen counts by its frequency in the
        whole automaton and leads where it mostly leads.
        """
        row, result = 0, 0.0
        for char in string:
            total, _, steps = self.rows[row]
            seen, usual = self.overall.get(char, (0, row))
            count, row = steps.get(char, (0, usual))
            result += math.log((count + (seen + 1 / ALPHABET) / (self.steps + 1)) / (total + 1))
        total, ends, _ = self.rows[row]
        return result + math.log((ends + 1 / ALPHABET) / (total + 1))


def infer(strings: Iterable[str], alpha: float = 0.05) -> Automaton:
    """The automaton of ``strings``, of which there must be one at least. A smaller ``alpha`` merges more states."""
    root = prefix_tree(strings)
    kept = {id(root): root}
    while True:
        open_steps = [step for k in kept.values() for _, step in sorted(k.next.items()) if id(step[1]) not in kept]
        if not open_steps:
            break
        step = max(open_steps, key=lambda s: s[0])
        node = step[1]
        match = next((k for k in kept.values() if compatible(k, node, alpha)), None)
        if match is None:
            kept[id(node)] = node
        else:
            step[1] = match
            _fold(match, node)
    number = {key: i for i, key in enumerate(kept)}
    return Automaton(
        [(k.total, k.ends, {c: (n, number[id(to)]) for c, (n, to) in k.next.items()}) for k in kept.values()]
    )
