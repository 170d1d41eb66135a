"""Suffix arrays by induced sorting, and common prefixes in text order, over NumPy arrays.

Suffixes are classified by whether they are smaller or larger than the next one. The
leftmost smaller ones cut the text into substrings; these are sorted and named, which gives
the order of their suffixes, and one scan of the buckets in each direction induces the order
of all others. Each scan handles a bucket's suffixes together instead of one by one.
"""

from __future__ import annotations

import numpy as np


def classify(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is, as the end is smallest."""
    step = np.sign(np.diff(text.astype(np.int16)))
    changes = np.flatnonzero(step)
    following = np.append(changes, -1)[np.searchsorted(changes, np.arange(len(step)))]
    return np.append(np.where(following < 0, False, step[following] > 0), True)


def _append(order: np.ndarray, ends: np.ndarray, found: np.ndarray, letters: np.ndarray, way: int) -> None:
    """Put suffixes into their letters' buckets in the order given, growing upwards or downwards."""
    sort = np.argsort(letters, kind="stable")
    counts = np.bincount(letters, minlength=256)
    place = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[np.repeat(ends, counts) + way * place] = found[sort]
    ends += way * counts


def induce(text: np.ndarray, smaller: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from that of the leftmost smaller ones, ``cuts``."""
    sizes = np.bincount(text, minlength=256)
    last = np.cumsum(sizes)
    first = last - sizes
    order = np.full(len(text), -1, np.int64)
    own = np.bincount(text[cuts], minlength=256)
    cut_ends = np.cumsum(own)
    grouped = cuts[np.argsort(text[cuts], kind="stable")]
    for way, kind, letters in ((1, False, range(256)), (-1, True, range(255, -1, -1))):
        ends = first.copy() if way == 1 else last - 1
        starts = ends.copy()
        for letter in letters:
            if not sizes[letter]:
                continue
            done = starts[letter]
            while True:
                # Suffixes of this bucket not yet looked at; looking may add to the bucket.
                new = order[done : ends[letter]] if way == 1 else order[ends[letter] + 1 : done + 1][::-1]
                done = ends[letter]
                if not len(new):
                    break
                before = new[new > 0] - 1
                before = before[smaller[before] == kind]
                _append(order, ends, before, text[before], way)
            rest = grouped[cut_ends[letter] - own[letter] : cut_ends[letter]] if way == 1 else larger[letter]
            before = rest[rest > 0] - 1
            before = before[smaller[before] == kind]
            _append(order, ends, before, text[before], way)
        if way == 1:
            # The larger suffixes are in order now; the way back reads them from the end.
            larger = [order[a:b][::-1].copy() for a, b in zip(first, ends)]
    order[0] = len(text) - 1  # nothing induces the end
    return order


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return order, ranks


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    padded, words = np.append(text, np.zeros(8, np.uint8)), np.zeros(len(text), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + len(text)]
    return words


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in their sorted order.

    The last byte must be zero and occur nowhere else.
    """
    smaller = classify(text)
    cuts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(cuts) < 2:
        return induce(text, smaller, cuts)
    # First induce the order of the substrings between cuts, from cuts sorted by letter alone.
    order = induce(text, smaller, cuts)
    is_cut = np.zeros(len(text), bool)
    is_cut[cuts] = True
    order = order[is_cut[order]]
    names = np.empty(len(text), np.int64)
    names[order] = np.cumsum(_differ(text, order, cuts))
    # The names form a shorter text, whose suffixes are sorted by doubling.
    ranks, width = names[cuts], 1
    while True:
        following = np.append(ranks[width:], np.full(min(width, len(ranks)), -1)) + 1
        order, ranks = _rank(ranks * (len(cuts) + 2) + following)
        if ranks[order[-1]] == len(cuts) - 1:
            return induce(text, smaller, cuts[order])
        width *= 2


def _differ(text: np.ndarray, order: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Whether each cut's substring, up to the next cut, differs from that of the one before in ``order``."""
    length = np.empty(len(text), np.int64)
    length[cuts] = np.append(np.diff(cuts) + 1, 1)
    words, size = _words(text), length[order]
    same = np.append(False, size[1:] == size[:-1])
    for at in range(0, int(size.max()), 8):
        left = np.flatnonzero(same & (size > at))
        if not len(left):
            break
        unused = (8 * np.maximum(0, at + 8 - size[left])).astype(np.uint64)
        a, b = words[order[left] + at], words[order[left - 1] + at]
        same[left] = (a ^ b) >> unused == 0
    return ~same


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, bytes shared with the suffix before it in ``order``, at most ``most``.

    Neighbouring positions whose partners are neighbours too share one comparison: only the
    last of such a run is compared, the others follow from it or from a mismatch between.
    """
    n = len(text)
    partner = np.full(n, -1, np.int64)
    partner[order[1:]] = order[:-1]
    position = np.arange(n)
    run_end = np.append(np.diff(partner) != 1, True) | (partner < 0)
    last = np.flatnonzero(run_end & (partner >= 0))
    shared, words = np.zeros(n, np.int64), _words(text)
    left, at = last, 0
    while len(left) and at < most:
        a, b = np.minimum(left + at, n - 1), np.minimum(partner[left] + at, n - 1)
        different = words[a] ^ words[b]
        same = different == 0
        shared[left[same]] = at + 8
        for byte in range(8):
            hit = ~same & (different >> np.uint64(56 - 8 * byte) != 0)
            shared[left[hit]] = at + byte
            same = same | hit
        left, at = left[different == 0], at + 8
    equal = (partner >= 0) & (text == text[partner])
    stops = np.flatnonzero(~equal | run_end)
    stop = stops[np.searchsorted(stops, position)]
    reach = stop - position + np.where(equal[stop], shared[stop], 0)
    return np.where(partner >= 0, np.minimum(reach, most), 0)
