"""Column-name styles: internal snake_case, display and warehouse-safe names."""

from __future__ import annotations

from blotter.schema import DISPLAY_NAME_OVERRIDES


def display_name(snake: str) -> str:
    """``dr_no`` -> ``Dr No``: underscores become spaces, each word capitalised."""
    if snake in DISPLAY_NAME_OVERRIDES:
        return DISPLAY_NAME_OVERRIDES[snake]
    return " ".join(w[:1].upper() + w[1:].lower() for w in snake.split("_"))


def warehouse_name(display: str) -> str:
    """Spaces and ``-`` become ``_`` (``Part 1-2`` -> ``Part_1_2``)."""
    return display.replace(" ", "_").replace("-", "_")


def rename_all(df, fn):
    """Apply ``fn`` to every column name, refusing collisions."""
    names = [fn(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would merge columns: {names}")
    return df.toDF(*names)
