"""Builders for the DuckDB SQL that states what each query returns, used to test the queries.

The SQL texts themselves live beside each query's code as module constants; this module
only holds the shared fragments: parsing landing lines with DuckDB's JSON functions under
the same permissive rules, and wide-table cells.
"""

from __future__ import annotations

from collections.abc import Sequence

_KIND = r"split_part(regexp_extract(file_name, '[^/]*$'), '_', 1)"
_BLANK = r"regexp_matches(line, '^\s*$')"

# DuckDB JSON type names of integers.
_INT_TYPES = "('UBIGINT', 'BIGINT')"


def _object(line: str = "line") -> str:
    return f"CASE WHEN json_valid({line}) AND json_type({line}) = 'OBJECT' THEN {line}::JSON END"


def _long(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN {_INT_TYPES} "
            f"THEN TRY_CAST(json_extract(j, '$.{field}') AS BIGINT) END")


def _text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN {_any_text(field)} END"


def _any_text(field: str) -> str:
    return f"json_extract_string(j, '$.{field}')"


def _time(field: str) -> str:
    s = f"json_extract_string(j, '$.{field}')"
    return (f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN coalesce("
            f"try_strptime({s}, '%Y-%m-%d %H:%M:%S'), try_strptime({s}, '%Y-%m-%dT%H:%M:%S')) "
            f"WHEN json_type(j, '$.{field}') IN {_INT_TYPES} "
            f"THEN make_timestamp(TRY_CAST(json_extract(j, '$.{field}') AS BIGINT) * 1000000) END")


_FIELDS = {
    "event": [("event_id", "long"), ("game_id", "long"), ("player_id", "long"),
              ("event_type", "text"), ("event_time", "time")],
    "game": [("game_id", "long"), ("location", "text"), ("type", "text"),
             ("started_at", "time"), ("tournament_id", "long")],
    "player": [("id", "long"), ("last_name", "any"), ("first_name", "any"), ("address", "any"),
               ("email", "any"), ("phone", "any"), ("description", "any")],
}
_CONVERT = {"long": _long, "text": _text, "any": _any_text, "time": _time}


def parsed_lines_sql(kind: str, meta: bool = False) -> str:
    """SELECT of the typed rows of one kind's non-blank lines (optionally with delivery columns)."""
    cols = [f"{_CONVERT[t](f)} AS {f}" for f, t in _FIELDS[kind]]
    if meta:
        cols = ["file_name", "line_no", "received_at"] + cols
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, {_object()} AS j FROM landing_line "
            f"WHERE {_KIND} = '{kind}' AND NOT {_BLANK})")


def bad_lines_sql() -> str:
    """Lines of the three kinds that are not a JSON object or lose a present, non-null field."""
    parts = []
    for kind, fields in _FIELDS.items():
        lost = " OR ".join(
            f"(json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL' AND ({_CONVERT[t](f)}) IS NULL)"
            for f, t in fields
        )
        parts.append(
            f"SELECT file_name, line_no, line FROM (SELECT *, {_object()} AS j FROM landing_line "
            f"WHERE {_KIND} = '{kind}' AND NOT {_BLANK}) WHERE j IS NULL OR {lost}"
        )
    return " UNION ALL ".join(parts)


def file_stats_sql() -> str:
    return (f"SELECT file_name, min({_KIND}) AS kind, min(received_at) AS received_at, count(*) AS lines, "
            f"count(*) FILTER (WHERE {_BLANK}) AS blank, "
            f"count(*) FILTER (WHERE NOT {_BLANK} AND ({_object()}) IS NULL) AS malformed "
            f"FROM landing_line GROUP BY file_name")


def count_cells(bucket: str, labels: Sequence[tuple[str, str | None]]) -> str:
    """Wide-table cells: one count per (column name, bucket literal), null for an empty cell.

    A literal of None makes the column that counts rows whose bucket is null.
    """
    cells = []
    for name, literal in labels:
        cond = f"{bucket} IS NULL" if literal is None else f"{bucket} = {literal}"
        cells.append(f'NULLIF(count(*) FILTER (WHERE {cond}), 0) AS "{name}"')
    return ", ".join(cells)


def month_cells(bucket: str, months: Sequence[str], with_null: bool) -> str:
    labels = ([("null", None)] if with_null else []) + [(m, f"'{m}'") for m in months]
    return count_cells(bucket, labels)


def year_cells(bucket: str, years: Sequence[int], with_null: bool) -> str:
    labels = ([("null", None)] if with_null else []) + [(str(y), str(y)) for y in years]
    return count_cells(bucket, labels)


def top_with_ties_sql(counts_sql: str, measure: str, columns: str) -> str:
    return f"WITH c AS ({counts_sql}) SELECT {columns} FROM c WHERE {measure} = (SELECT max({measure}) FROM c)"


def top_per_group_sql(counts_sql: str, measure: str, group: str, columns: str) -> str:
    return (f"WITH c AS ({counts_sql}), m AS (SELECT {group}, max({measure}) AS top FROM c GROUP BY {group}) "
            f"SELECT {columns} FROM c JOIN m ON c.{group} IS NOT DISTINCT FROM m.{group} AND c.{measure} = m.top")
