"""What a Python worker remembers from task to task, for one operator at a time.

Workers outlive the stage that they were started for.  If each operator kept its
tables and words in them, a run of several stages would need memory for all.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

_owner: list[str] = [""]
_values: dict[Hashable, Any] = {}


def make_room(owner: str) -> None:
    """Drop what any operator but ``owner`` kept, and give the memory back to the machine."""
    if _owner[0] != owner:
        _owner[0] = owner
        if _values:
            _values.clear()
            # Freed memory stays with the process otherwise; only some C libraries have the call.
            getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)(0)


def remembered(owner: str, key: Hashable, build: Callable[[], Any]) -> Any:
    """The value that ``build`` gives for ``key``, kept until another operator needs room."""
    make_room(owner)
    if key not in _values:
        _values[key] = build()
    return _values[key]
