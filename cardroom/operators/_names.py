"""Helpers for column lists and collision-free temporary names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def as_list(cols: str | Iterable[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def temp_name(taken: Sequence[str], stem: str) -> str:
    """A column name not among `taken`, so an input column is never overwritten."""
    name = f"__{stem}"
    while name in taken:
        name = f"_{name}"
    return name
