"""Delivered JSON-line files, held one row per line: file_name, line_no, received_at, line.

The file kind (event, game or player) is the text before the first underscore of the file
name's last segment, and says which fixed schema the lines follow. Lines are parsed with
Spark's permissive JSON reader, in the JVM and in one pass:

* a blank line (empty or white space only) gives no row;
* a line that is not one JSON object gives a row of nulls;
* a field of the wrong JSON type is null on its own and the rest of the row is kept; a number
  given for a text field keeps its text, and in player lines so does any other JSON value;
* times accept a date (midnight) and 'yyyy-MM-dd HH:mm:ss', also with 'T' and with fractions of a
  second, as UTC; after the 'T' form a zone offset is applied. A JSON integer counts seconds
  since 1970-01-01 00:00:00 UTC.

A line "loses information" when it is not a JSON object, or when a field whose JSON value
was present and not null comes out null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType
from pyspark.sql.window import Window

from cardroom.functions.text import file_kind, is_blank
from cardroom.duckdb_sql import bad_lines_sql, file_stats_sql, parsed_lines_sql
from cardroom.schemas import BY_KIND

PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "__end"
META = ("file_name", "line_no", "received_at")

# Numbers and truth values outside JSON strings. MARK before a text says that it stood there as one.
_LITERALS = (r'\G((?:[^"0-9tf-]++|"(?:[^"\\]++|\\.)*+")*+)'
             r'((?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false)(?![0-9.eE+-]|\s*:))')
MARK = r"\u0001"


def _kind_of(kind: str) -> StructType:
    if kind not in BY_KIND:
        raise ValueError(f"unknown file kind {kind!r}; use one of {', '.join(BY_KIND)}")
    return BY_KIND[kind]


# The expressions of this module are written as SQL text, in which `line` is the name of a column.

def _values(line: str, fields: str) -> str:
    """The line and an end mark read as a JSON array: '[' + line + ',{"__end":"<hash of the line>"}]'.

    Spark's JSON reader stops after the first value of a text, so a line such as
    '{"a": 1} xyz' or '{"a": 1}] xyz' would pass for one object if read on its own. Here only a
    line that holds exactly one object gives an array of two with the mark in the second.
    """
    return (f"""from_json(concat('[', {line}, ',{{"{END}":"', xxhash64({line}), '"}}]'), 'array<struct<{fields}{END}: string>>', """
            f"map({', '.join(repr(text) for option in PARSE_OPTIONS.items() for text in option)}))")


def _single(values: str, line: str) -> str:
    """The line was exactly one JSON object."""
    return (f"coalesce(size({values}) = 2 AND get({values}, 0) IS NOT NULL "
            f"AND get({values}, 1).{END} = string(xxhash64({line})), false)")


# Seconds since the epoch of the first and last instants a time may hold, in years 1 to 9999.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799
_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d(\.\d{1,9})?"


def _time(text: str, seconds: str = "bigint(NULL)") -> str:
    """A time from its text or from whole seconds; null for any other layout or an impossible date."""
    return f"""coalesce(try_cast(CASE
        WHEN {text} RLIKE r'^{_DATE}[ T]{_CLOCK}$' THEN {text} || 'Z'
        WHEN {text} RLIKE r'^{_DATE}$' THEN {text} || 'T00:00:00Z'
        WHEN {text} RLIKE r'^{_DATE}T{_CLOCK}(Z|[+-][0-9][0-9]:[0-9][0-9])$' THEN {text} END AS timestamp),
        CASE WHEN {seconds} BETWEEN {FIRST_SECOND} AND {LAST_SECOND} THEN timestamp_seconds({seconds}) END)"""


def _struct(fields: dict[str, str], lossy: str) -> str:
    return f"named_struct({''.join(f'{name!r}, {value}, ' for name, value in fields.items())}'lossy', {lossy})"


def _exact_row(line: str, schema: StructType) -> str:
    """The fields of a line and `lossy`, by the exact text and type of each value.

    Numbers and truth values are put in quotes behind a mark first, since the reader would write
    1.50 as 1.5. Only player fields keep objects and arrays; they are read as text, in which keys
    stay in order.
    """
    any_text = schema == BY_KIND["player"]
    texts, fields, lost = {}, {}, []
    for f in schema.fields:
        value, text = f"get(v, 0).{f.name}", f"t.{f.name}"
        texts[f.name] = value if any_text else f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_variant_get({value}, '$', 'string') END"
        present = f"{value} IS NOT NULL" if any_text else f"({value} IS NOT NULL AND NOT is_variant_null({value}))"
        literal = f"CASE WHEN startswith({text}, '{MARK}') THEN substring({text}, 2) END"
        whole = f"CASE WHEN {text} RLIKE '^{MARK}-?[0-9]+$' THEN try_cast(substring({text}, 2) AS bigint) END"
        if isinstance(f.dataType, LongType):
            fields[f.name] = whole
        elif isinstance(f.dataType, TimestampType):
            fields[f.name] = _time(text, whole)
        elif any_text:
            fields[f.name] = f"""coalesce({literal}, regexp_replace({text}, r'"\\\\u0001([^"]*)"', '$1'))"""
        else:
            fields[f.name] = f"CASE WHEN NOT startswith({text}, '{MARK}') THEN {text} WHEN {literal} NOT IN ('true', 'false') THEN {literal} END"
        lost.append(f"{present} AND {fields[f.name]} IS NULL")
    kind = "string" if any_text else "variant"
    nothing = _struct({f.name: f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields}, "true")
    quoted = f"""regexp_replace({line}, r'{_LITERALS}', r'$1"\\\\u0001$2"')"""
    return f"""element_at(transform(array({quoted}), q -> element_at(transform(
        array({_values("q", "".join(f"{f.name}: {kind}, " for f in schema.fields))}), v -> element_at(transform(
        array({_struct(texts, "false")}), t -> CASE WHEN {_single("v", "q")} THEN {_struct(fields, " OR ".join(lost))} ELSE {nothing} END
        ), 1)), 1)), 1)"""


def _steps(line: str, schema: StructType, flag: bool = False) -> tuple[str, str, str]:
    """How a line is read: its values v, from these its times t, and from both the row.

    The row is a struct of the schema's fields and `lossy`, which is only reliable with `flag`.

    Fields are null when the line is not one JSON object. Most lines are read once, with ids as
    numbers and all else as text. Where that fails, or leaves open which JSON type a value had or
    what was lost, the line is read again by the exact text of its values.
    """
    any_text = schema == BY_KIND["player"]
    # What the reader may have written anew: fractions, exponents, objects and arrays, and, where only
    # text and numbers count, truth values.
    unclear = r"^(0|-\d+|-?\d+(\.\d+(E-?\d+)?|E-?\d+)|[\[{](?s:.*))$" if any_text else r"^([-\d\[{](?s:.*)|true|false)$"
    read, fields, clear = "", {}, [_single("v", line)]
    for f in schema.fields:
        value = f"get(v, 0).{f.name}"
        if isinstance(f.dataType, TimestampType):
            fields[f.name] = f"t.{f.name}"
            clear.append(f"({value} IS NULL OR t.{f.name} IS NOT NULL)")
        else:
            fields[f.name] = value
            if isinstance(f.dataType, StringType):
                clear.append(f"({value} IS NULL OR NOT {value} RLIKE r'{unclear}')")
            elif flag:
                clear.append(f"{value} IS NOT NULL")
        read += f"{f.name}: {'bigint' if isinstance(f.dataType, LongType) else 'string'}, "
    times = {f.name: _time(f"get(v, 0).{f.name}") for f in schema.fields if isinstance(f.dataType, TimestampType)}
    row = f"CASE WHEN {' AND '.join(clear)} THEN {_struct(fields, 'false')} ELSE {_exact_row(line, schema)} END"
    return _values(line, read), _struct(times, "false"), row


def _row(line: str, schema: StructType, flag: bool = False) -> Column:
    values, times, row = _steps(line, schema, flag)
    return F.expr(f"element_at(flatten(transform(array({values}), v -> transform(array({times}), t -> {row}))), 1)")


# Each parse below appears once in its expression and is bound to a lambda variable, so
# however often a result is used, and even when the optimizer moves a filter onto the
# expression, the line is parsed once.

def parsed(line: str, kind: str) -> Column:
    """The line parsed under the kind's schema, as a struct; all fields null when the line is
    not exactly one JSON object."""
    return _row(line, _kind_of(kind)).dropFields("lossy")


def is_object(line: str) -> Column:
    """True when the whole line is exactly one JSON object (outer white space allowed, any keys)."""
    return F.expr(f"exists(array({_values(line, '')}), v -> {_single('v', line)})")


def not_an_object(line: str) -> Column:
    """True when a (non-blank) line is not one complete JSON object."""
    return ~is_object(line)


def lossy(line: str, kind: str) -> Column:
    """True when reading the line under the kind's schema loses information.

    It does when the line is not one JSON object, or when a field whose JSON value is present
    and not null comes out null (a wrong type, an unreadable time).
    """
    return _row(line, _kind_of(kind), flag=True)["lossy"]


def lines_of_kind(landing: DataFrame, kind: str) -> DataFrame:
    """Landing rows of files of one kind."""
    _kind_of(kind)
    return landing.where(file_kind("file_name") == F.lit(kind))


def parse_lines(landing: DataFrame, kind: str, keep_meta: bool = False, keep_flag: bool = False,
                keep_line: bool = False) -> DataFrame:
    """Typed rows, one per non-blank line of the kind's files, repeats and re-deliveries included.

    keep_meta adds file_name, line_no and received_at; keep_line adds the line itself;
    keep_flag adds `lossy`, true when the line lost information in parsing (see the module
    note). Each step is a generator over a one-element array, so a later filter stays above the
    parse instead of being copied into it.
    """
    schema = _kind_of(kind)
    rows = lines_of_kind(landing, kind).where(~is_blank("line"))
    meta = [F.col(c) for c in META] if keep_meta else []
    if keep_line:
        meta.append(F.col("line"))
    values, times, row = _steps("line", schema, keep_flag)
    read = rows.selectExpr("file_name", "line_no", "received_at", "line", f"inline(array(struct({values} AS v)))")
    timed = read.selectExpr("*", f"inline(array(struct({times} AS t)))")
    typed = timed.select(*meta, F.expr(f"inline(array({row}))"))
    return typed if keep_flag else typed.drop("lossy")


def bad_lines(landing: DataFrame) -> DataFrame:
    """Lines of event, game and player files whose permissive reading loses information.

    One scan: each line is parsed under its own kind's schema inside one CASE expression.
    Columns: file_name, line_no, line (unchanged).
    """
    kind = file_kind("file_name")
    lost = F.lit(False)
    for name in BY_KIND:
        lost = F.when(kind == F.lit(name), lossy("line", name)).otherwise(lost)
    return (
        landing.where(kind.isin(*BY_KIND) & ~is_blank("line"))
        .where(lost)
        .select("file_name", "line_no", "line")
    )


def file_stats(landing: DataFrame) -> DataFrame:
    """Per delivered file: kind, received_at, lines, blank lines and lines that are not a JSON object.

    One aggregate; the map-side partial counts make a very large file cheap to shuffle.
    """
    blank = is_blank("line")
    malformed = ~blank & not_an_object("line")
    return landing.groupBy("file_name").agg(
        F.first(file_kind("file_name")).alias("kind"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(malformed, 1)).alias("malformed"),
    )


def file_fingerprints(landing: DataFrame) -> DataFrame:
    """Per delivered file: received_at, line count and an order-independent content fingerprint.

    The fingerprint is the XOR over the file's lines of two 64-bit hashes of (line_no,
    line), so it comes from one aggregate that never gathers a file's lines in one place
    and can be kept as streaming state. Columns: file_name, received_at, lines, h1, h2.
    """
    return landing.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64("line", "line_no")).alias("h2"),
    )


def copies_of_earlier_files(fingerprints: DataFrame) -> DataFrame:
    """From per-file fingerprints: each file whose content equals an earlier file's, with the
    earliest such file by (received_at, file_name). Columns: file_name, original."""
    content = ["lines", "h1", "h2"]
    first = F.min(F.struct("received_at", "file_name")).over(Window.partitionBy(*content))
    return (
        fingerprints.withColumn("original", first.getField("file_name"))
        .where(F.col("file_name") != F.col("original"))
        .select("file_name", "original")
    )


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier file, with the earliest such file.

    Contents are equal when the line counts and the text at every line_no are equal. Files
    with equal fingerprints (line count and 128 bits of hash, see file_fingerprints) are
    grouped, and the earliest by (received_at, file_name) is the original. Unequal contents
    collide with probability about 2^-128 per pair. Columns: file_name, original.
    """
    return copies_of_earlier_files(file_fingerprints(landing))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# The same permissive reading written with DuckDB's JSON functions, over a view named
# landing_line.

EVENT_LINES_SQL = parsed_lines_sql("event")
GAME_LINES_SQL = parsed_lines_sql("game")
PLAYER_LINES_SQL = parsed_lines_sql("player")
BAD_LINES_SQL = bad_lines_sql()
FILE_STATS_SQL = file_stats_sql()
REDELIVERED_FILES_SQL = (
    "WITH f AS (SELECT file_name, min(received_at) AS received_at, count(*) AS lines, "
    "md5(string_agg(CAST(line_no AS VARCHAR) || ':' || CAST(length(line) AS VARCHAR) || ':' || line, '|' "
    "ORDER BY line_no)) AS content FROM landing_line GROUP BY file_name), "
    "r AS (SELECT file_name, first_value(file_name) OVER (PARTITION BY lines, content "
    "ORDER BY received_at, file_name) AS original FROM f) "
    "SELECT file_name, original FROM r WHERE file_name <> original"
)
