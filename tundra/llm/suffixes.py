"""Suffix arrays of byte strings by induced sorting, as array operations."""

from __future__ import annotations

import numpy as np

PRIME = 0x100000001B3


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each string of ``size`` symbols in ``data``, joined from the hashes of strings of power-of-two length."""
    have, width = data.astype(np.uint64) + np.uint64(1), 1
    total, done = np.zeros(len(data) + 1, np.uint64), 0
    while done < size:
        factor = np.uint64(pow(PRIME, width, 1 << 64))
        if size & width:
            n = max(0, min(len(total), len(have) - done))
            total = total[:n] * factor + have[done : done + n]
            done += width
        n = max(0, len(have) - width)
        have = have[:n] * factor + have[width : width + n]
        width *= 2
    return total


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes of ``data`` in order of their first ``depth`` symbols or more.

    ``data`` holds small whole numbers from 1. Suffixes are of type S if they
    are smaller than the next one, else L. The leftmost S of each run are
    sorted first, and their order induces that of all L and then of all S
    suffixes in one scan each over the buckets of first symbols.
    """
    text = np.append(data, 0)
    n = len(text)
    change = np.flatnonzero(text[:-1] != text[1:])
    run = np.searchsorted(change, np.arange(n - 1))
    small = np.append(text[change[run]] < text[change[run] + 1], True) if n > 1 else np.ones(1, bool)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = sorted_starts(text, small, leftmost, depth)
    return induce(text, small, order)[1:]


def sorted_starts(text: np.ndarray, small: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the suffixes there, from the order of the substrings between them.

    Substrings are ranked by their symbols and types, six at a time. Then each
    round extends the ranks by those of the substrings that follow, to twice
    the reach. Only ties take part, and rounds end at ``depth`` symbols.
    """
    sizes = np.diff(starts, append=len(text)) + 1
    typed = np.append(text * 2 + small + 1, np.zeros(6, text.dtype)).astype(np.int64)
    rank, tied, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(tied) and at < sizes[tied].max():
        word = np.zeros(len(tied), np.int64)
        for i in range(at, at + 6):
            word = word * 1024 + np.where(i < sizes[tied], typed[np.minimum(starts[tied] + i, len(typed) - 1)], 0)
        tied = refine(rank, word, tied)
        at += 6
    reach = 1
    while len(tied) and reach <= depth:
        after = tied + reach
        tied = refine(rank, np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)] + 1, 0), tied)
        reach *= 2
    return starts[np.argsort(rank, kind="stable")]


def refine(rank: np.ndarray, key: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Split the ranks of the ``tied`` places by ``key``, in place; return those still tied. A rank is the number of smaller ones."""
    order = np.lexsort((key, rank[tied]))
    old, key, places = rank[tied][order], key[order], np.arange(len(order))
    new_rank = np.append(True, old[1:] != old[:-1])
    new_key = new_rank | np.append(True, key[1:] != key[:-1])
    first = lambda new: np.maximum.accumulate(np.where(new, places, 0))
    rank[tied[order]] = old + first(new_key) - first(new_rank)
    alone = new_key & np.append(new_key[1:], True)
    return np.sort(tied[order[~alone]])


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted ``leftmost`` ones.

    Going through the buckets of first symbols upwards, each suffix places the
    L suffix before it at the front of that one's bucket; going downwards, each
    places the S suffix before it at the back. A bucket is handled as a whole,
    and again for those that it places in itself.
    """
    symbols = int(text.max()) + 1
    if not len(leftmost) or leftmost[0] != len(text) - 1:
        leftmost = np.append(len(text) - 1, leftmost[leftmost != len(text) - 1])
    first = text[leftmost]
    seeds = np.split(leftmost[np.argsort(first, kind="stable")], np.cumsum(np.bincount(first, minlength=symbols))[:-1])
    large: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    less: list[list[np.ndarray]] = [[] for _ in range(symbols)]

    def place(found: np.ndarray, kind: bool, into: list[list[np.ndarray]]) -> None:
        before = found[found > 0] - 1
        before = before[small[before] == kind]
        if len(before):
            first = text[before]
            by_symbol = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[by_symbol])) + 1
            for part in np.split(before[by_symbol], cuts):
                into[text[part[0]]].append(part)

    for c in range(symbols):
        done = 0
        while done < len(large[c]):
            done += 1
            place(large[c][done - 1], False, large)
        place(seeds[c], False, large)
    for c in range(symbols - 1, -1, -1):
        done = 0
        while done < len(less[c]):
            done += 1
            place(less[c][done - 1], True, less)
        place(np.concatenate(large[c])[::-1] if large[c] else np.zeros(0, np.int64), True, less)
    out = [np.array([len(text) - 1])]
    for c in range(symbols):
        out += large[c] + [x[::-1] for x in less[c][::-1]]
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int, least: int = 0) -> np.ndarray:
    """At each position, how many symbols its suffix shares with the one before it in ``order``, ``depth`` at most.

    Found for all positions at once, in text order, by trying ever shorter
    strings and comparing their hashes. Positions that can no longer reach
    ``least`` are not followed further, and what they share is a lower bound.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(data), np.int64)
    at = np.flatnonzero(before >= 0)
    width = 1 << (depth.bit_length() - 1)
    while width:
        hashes = string_hashes(data, width)
        a, b = at + shared[at], before[at] + shared[at]
        inside = (a < len(hashes)) & (b < len(hashes))
        equal = inside.copy()
        equal[inside] = hashes[a[inside]] == hashes[b[inside]]
        shared[at[equal]] += width
        at = at[shared[at] + width > least]
        width //= 2
    return np.minimum(shared, depth)
