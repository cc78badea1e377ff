"""What a Python worker keeps between tasks: one large object at a time.

Workers outlive the stages they serve, so an object that one stage needs would still take
memory while another stage builds its own.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def keep(key: Hashable, make: Callable[[], T]) -> T:
    """The object kept under ``key``; if there is none, it is made and takes the place of any other."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Lets go of what earlier stages kept."""
    _kept.clear()
