"""A bounded memory of computed values."""

from __future__ import annotations


class Memory(dict):
    """Keeps what was used since about the last ``size`` new keys.

    Full, it becomes the older generation; keys that are asked for again come back from there.
    """

    def __init__(self, size: int, compute=None):
        super().__init__()
        self.size, self.compute, self.older = size, compute, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value

    def forget(self) -> None:
        """Free everything at once. The owner's method in ``compute`` would keep it until a collection."""
        self.older.clear()
        self.clear()

    def age(self) -> None:
        """Call between uses; the only place where keys are forgotten."""
        if len(self) > self.size:
            self.older.clear()  # first, so that three generations never exist at once
            self.older = dict(self)
            self.clear()
