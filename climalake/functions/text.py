"""Text helpers: white-space stripping and fixed-width field slicing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: spaces, tabs, carriage returns.
_EDGE_WS = r"^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove all leading and trailing white space (``trim`` alone keeps tabs)."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def blank_to_null(col: Column | str) -> Column:
    """Empty or white-space-only text becomes NULL; other text is unchanged."""
    c = _c(col)
    return F.when(c.rlike(r"\S"), c)


def fixed_width_fields(line: Column | str, names: Sequence[str],
                       starts: Sequence[int]) -> list[Column]:
    """Cut a fixed-width line into named, stripped fields.

    ``starts`` are 1-based start columns.  A field runs to the next start and
    the last one to the end of the line; a line too short gives an empty field,
    which becomes NULL like any blank field.
    """
    if len(names) != len(starts):
        raise ValueError("names and starts must have the same length")
    c = _c(line)
    out = []
    for i, (name, start) in enumerate(zip(names, starts)):
        if i + 1 < len(starts):
            piece = F.substring(c, start, starts[i + 1] - start)
        else:
            piece = F.substring(c, start, 1 << 30)
        out.append(blank_to_null(strip_ws(piece)).alias(name))
    return out
