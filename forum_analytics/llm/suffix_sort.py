"""Sorting of all suffixes of a text by induction, with queues that overflow to disk.

Only the suffixes that start a rise after a fall are compared.  The order of
all others follows from theirs: scanning the sorted suffixes upwards and then
downwards, each one passes its predecessor on to the queue of the predecessor's
first letter, where it waits for its turn.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Places that the queues hold in memory before they write them to an unnamed file that goes with the task.
PLACES_IN_MEMORY = 1 << 23


class LetterQueues:
    """A first-in first-out queue of text positions for each letter."""

    def __init__(self, limit: int = PLACES_IN_MEMORY):
        self.parts: dict[int, list] = {}
        self.limit, self.held, self.file = limit, 0, None

    def push(self, places: np.ndarray, letters: np.ndarray) -> None:
        """Append each place to its letter's queue, in order."""
        if not len(places):
            return
        order = np.argsort(letters, kind="stable")
        places, letters = places[order], letters[order]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for letter, part in zip(letters[np.r_[0, cuts]].tolist(), np.split(places, cuts), strict=True):
            self.parts.setdefault(letter, []).append(part)
        self.held += len(places)
        if self.held > self.limit:
            self.spill()

    def spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts.values():
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self.file.tell(), part.nbytes)
                    self.file.write(part.tobytes())
        self.held = 0

    def load(self, part) -> np.ndarray:
        if isinstance(part, np.ndarray):
            self.held -= len(part)
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(part[1]), np.int64)

    def pop(self, letter: int) -> np.ndarray:
        """All places waiting for ``letter``, which leave the queue."""
        return np.concatenate([np.empty(0, np.int64), *map(self.load, self.parts.pop(letter, ()))])


def induced(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the ordered ``seeds``, the places where a rise starts."""
    letters = np.unique(text).tolist()
    started, falling = LetterQueues(), LetterQueues()
    started.push(seeds, text[seeds])
    lower: dict[int, np.ndarray] = {}

    def settle(queue: LetterQueues, letter: int, wanted: bool) -> np.ndarray:
        """The places due at ``letter``; predecessors with the same letter follow at once, others are queued."""
        done, now = [], queue.pop(letter)
        while len(now):
            done.append(now)
            now = pass_on(queue, now, letter, wanted)
        return np.concatenate([np.empty(0, np.int64), *done])

    def pass_on(queue: LetterQueues, places: np.ndarray, letter: int, wanted: bool) -> np.ndarray:
        before = places[places > 0] - 1
        before = before[rising[before] == wanted]
        same = text[before] == letter
        queue.push(before[~same], text[before[~same]])
        return before[same]

    for letter in letters:
        lower[letter] = settle(falling, letter, False)
        pass_on(falling, started.pop(letter), letter, False)
    ordered, higher = [], LetterQueues()
    for letter in reversed(letters):
        upper = settle(higher, letter, True)
        pass_on(higher, lower[letter][::-1], letter, True)
        ordered += [upper, lower[letter][::-1]]
    return np.concatenate([*ordered, [len(text) - 1]])[::-1]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by at least their first ``depth`` letters.

    ``text`` is of non-negative integers and ends in its only 0.
    """
    if len(text) < 2:
        return np.zeros(len(text), np.int64)
    step = np.sign(np.diff(text.astype(np.int64)))
    turn = np.where(step != 0, np.arange(len(step)), len(step))
    rising = np.r_[step[np.minimum.accumulate(turn[::-1])[::-1]] > 0, True]
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    # A first induction orders the stretches from one seed to the next; equal stretches get one name.
    ordered = induced(text, rising, seeds)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    ordered = ordered[is_seed[ordered]]
    number = np.zeros(len(text), np.int64)
    number[seeds] = np.arange(len(seeds))
    ends = np.r_[seeds[1:], len(text) - 1]
    sizes = ends[number[ordered]] - ordered + 1
    equal = sizes[1:] == sizes[:-1]
    left, offset = np.flatnonzero(equal), 0
    while len(left):
        differs = text[ordered[left] + offset] != text[ordered[left + 1] + offset]
        equal[left[differs]] = False
        offset += 1
        left = left[~differs & (sizes[left] > offset)]
    names = np.empty(len(seeds), np.int64)
    names[number[ordered]] = np.r_[0, np.cumsum(~equal)]
    # Names of twice as many stretches at a time, until all differ or reach far enough.
    reach = 1
    while reach <= depth and names.max() < len(names) - 1:
        following = np.r_[names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64)][: len(names)]
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        reach *= 2
    return induced(text, rising, seeds[np.argsort(names, kind="stable")])
