"""Suffix order of a byte array by two-stage sorting.

A suffix is either smaller than its successor (the suffix one byte on) or larger.  Only
the smaller kind is sorted directly.  One scan over the buckets of equal first bytes then
places the rest: when a suffix is met in order, the one before it, if of the larger kind,
takes the next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np

from sensorlag.llm.words import eight_bytes


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one a byte later; the last never does."""
    places = np.arange(len(text))
    changes = np.append(text[1:] != text[:-1], True)
    differs = np.minimum.accumulate(np.where(changes, places, len(text))[::-1])[::-1]
    following = np.append(text, 0)[differs + 1]
    return (differs < len(text) - 1) & (following > text)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, ordered by their first ``depth`` bytes."""
    if not len(text):
        return np.empty(0, np.int64)
    smaller = smaller_than_successor(text)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    prefixes = np.ndarray(len(text), f"S{depth}", padded, strides=(1,))
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(prefixes[direct], kind="stable")]

    sizes = np.bincount(text, minlength=256)
    begins = np.cumsum(sizes) - sizes
    free = begins.copy()  # next place for a suffix of the larger kind
    splits = begins + sizes - np.bincount(text[direct], minlength=256)
    order = np.empty(len(text), np.int64)
    sorted_from = np.cumsum(np.bincount(text[direct], minlength=256))

    def place(before: np.ndarray) -> None:
        before = before[before >= 0]
        before = before[~smaller[before]]
        heads = text[before]
        by_bucket = np.argsort(heads, kind="stable")
        counts = np.bincount(heads, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[free[heads[by_bucket]] + rank] = before[by_bucket]
        free[:] += counts

    place(np.array([len(text) - 1]))
    for byte in np.flatnonzero(sizes):
        scanned = begins[byte]
        while scanned < free[byte]:  # placing may lengthen the part being scanned
            upto = free[byte]
            place(order[scanned:upto] - 1)
            scanned = upto
        end = begins[byte] + sizes[byte]
        own = direct[sorted_from[byte] - (end - splits[byte]):sorted_from[byte]]
        order[splits[byte]:end] = own
        place(own - 1)
    return order


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each position flagged in ``starts``, whether the ``length`` bytes from it also
    begin at another flagged position: neighbours in suffix order with so long a common prefix."""
    order = suffix_order(text, length)
    order = order[starts[order]]
    view, last = eight_bytes(text), length % 8
    same = np.arange(max(0, len(order) - 1))
    for at in [*range(0, length - 7, 8), *([length - 8] if last else [])]:
        same = same[view[order[same] + at] == view[order[same + 1] + at]]
    repeated = np.zeros(len(text), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return repeated
