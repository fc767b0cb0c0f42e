"""String expressions: display names, landing file names and blank-line tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """first_name, one space, last_name, unchanged; null when either part is null."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def last_segment(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def file_kind(path: Column | str) -> Column:
    """Kind of a landing file: the text before the first underscore of its last segment."""
    return F.substring_index(last_segment(path), "_", 1)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    return F.col(line).rlike(r"^\s*$") if isinstance(line, str) else line.rlike(r"^\s*$")
