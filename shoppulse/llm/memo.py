"""A bounded memo for values computed per word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` computes and keeps ``make(key)``; at most ``2 * limit`` entries stay.

    When the memo is full, its entries become the old generation; those asked for
    again return to the new one, and the rest go when it is full in turn. Frequent
    words so stay in memory however many rare ones a task meets.
    """

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self._make, self._limit, self._old = make, limit, {}

    def __missing__(self, key):
        value = self._old.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        self[key] = value
        return value
