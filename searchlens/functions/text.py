"""Column expressions for click-log lines and JSON envelopes.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.  Regular expressions are Java
patterns; string functions count code points, not bytes or UTF-16 units.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as a Java character class: space, tab, LF, VT, FF, CR.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# A 32-bit integer token: optional sign, then ASCII digits only.
INT_TOKEN = "\\A[+-]?[0-9]+\\z"

# JSON white space (space, tab, LF, CR) around an envelope.
JSON_WS = " \t\n\r"

# Clock time HH:mm:ss with hour 00-23 and minute, second 00-59.
CLOCK_TIME = "\\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"


def strip_trailing_newlines(c: Column) -> Column:
    """Remove trailing carriage returns and line feeds only."""
    return F.regexp_replace(c, "[\\r\\n]+\\z", "")


# The ASCII white-space characters other than space, as a Java character class.
OTHER_WS = "[\\t\\n\\x0B\\f\\r]"


def split_fields(line: Column) -> Column:
    """Split a line at every single ASCII white-space character.

    Trailing white space is removed first, so trailing empty tokens vanish
    while leading and inner ones stay.  An empty line gives one empty token.
    Every ASCII white-space character is first mapped to a space, so the
    trailing strip is a plain ``rtrim`` and the split is on one plain
    character, which avoids compiling a pattern per row.
    """
    return F.split(F.rtrim(F.regexp_replace(line, OTHER_WS, " ")), " ", -1)


def int32_token(tok: Column) -> Column:
    """The token as an int, or null unless it is a sign and ASCII digits
    that fit in 32 bits."""
    return F.when(tok.rlike(INT_TOKEN), tok.try_cast("int"))


def strip_ends(tok: Column) -> Column:
    """Drop the first and last character, whatever they are."""
    return tok.substr(F.lit(2), F.length(tok) - 2)


def not_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; the value is computed once a row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unwrap_message(payload: Column) -> Column:
    """The string ``message`` member of a strict JSON object envelope.

    Null unless the payload is exactly one JSON object (strict syntax, no
    repeated member names, only white space around it) whose top-level
    member named exactly ``message`` is a JSON string.  Escapes are decoded.
    """
    return json_string_member(strict_json_object(payload), "message")


def json_string_member(parsed: Column, name: str) -> Column:
    """A top-level string member of a parsed variant, else null."""
    return computed_once(
        F.try_variant_get(parsed, f"$.{name}", "variant"),
        lambda member: F.when(F.schema_of_variant(member) == "STRING", member.cast("string")))


def json_integer_member(parsed: Column, name: str) -> Column:
    """A top-level integral member of a parsed variant as a long, else null."""
    return computed_once(
        F.try_variant_get(parsed, f"$.{name}", "variant"),
        lambda member: F.when(F.schema_of_variant(member).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                              member.cast("bigint")))


def strict_json_object(payload: Column) -> Column:
    """The payload parsed as a variant when it is one strict JSON object.

    The parser stops after the first value, so the payload is parsed inside
    an array, before its own hash.  If the second element is that hash, the
    first is all of the payload; with a ``}`` at its end it is an object.
    Member lookups on the result are null for a non-object, so no per-row
    schema is built.
    """
    # Trimming looks at every character, so only payloads that need it are trimmed.
    closed = payload.endswith("}") | F.rtrim(payload, F.lit(JSON_WS)).endswith("}")
    mark = F.xxhash64(payload).cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), mark, F.lit('"]')))
    return F.when(closed, computed_once(listed, lambda both: F.when(
        F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))))


def base_name(path: Column) -> Column:
    """The last component of a slash-separated path."""
    return F.regexp_extract(path, "[^/]*\\z", 0)


def name_matches(path: Column, pattern: str) -> Column:
    """Whether the file name (last path component) matches a glob.  The
    common ``*<suffix>`` form is a plain suffix test."""
    rest = pattern[1:]
    if pattern.startswith("*") and rest and not any(c in rest for c in "*?[/"):
        return path.endswith(rest)
    return base_name(path).rlike(glob_to_regex(pattern))


def glob_to_regex(pattern: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``) to an anchored
    Java regex that matches one path component."""
    out = ["\\A"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end == -1:
                out.append("\\[")
            else:
                body = pattern[i + 1:end].replace("\\", "\\\\")
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = end
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
        i += 1
    out.append("\\z")
    return "".join(out)


FOLDER_DATE = "/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\\z"
FILE_HOUR = "/([0-9]{4}-[0-9]{2}-[0-9]{2})/clicks-([01][0-9]|2[0-3])\\.log\\z"


def folder_date(path: Column) -> Column:
    """The date named by the folder that directly holds the file
    (``.../YYYY-MM-DD/name``), or null (also for impossible dates)."""
    text = F.regexp_extract(path, FOLDER_DATE, 1)
    return F.when(text != "", text.try_cast("date"))


def file_hour_start(path: Column) -> Column:
    """Start of the hour a log file covers: folder date plus the HH of a
    ``clicks-HH.log`` name; null for other names.  Built as text and cast,
    which uses Spark's own timestamp parser rather than a pattern."""
    day = F.regexp_extract(path, FILE_HOUR, 1)
    hh = F.regexp_extract(path, FILE_HOUR, 2)
    stamp = F.concat(day, F.lit(" "), hh, F.lit(":00:00"))
    return F.when(day != "", stamp.try_cast("timestamp_ntz"))


def clock_seconds(time_text: Column) -> Column:
    """Seconds since midnight of an exact ``HH:mm:ss`` text, else null."""
    return F.when(
        time_text.rlike(CLOCK_TIME),
        time_text.substr(1, 2).cast("int") * 3600
        + time_text.substr(4, 2).cast("int") * 60
        + time_text.substr(7, 2).cast("int"),
    )


def latest_time_at_or_before(limit: Column, time_text: Column) -> Column:
    """The latest date-time at or before ``limit`` (timestamp_ntz) whose
    clock reads ``time_text`` (``HH:mm:ss``); null for a malformed time."""
    secs = clock_seconds(time_text)
    same_day = F.timestamp_add("SECOND", secs, F.to_date(limit).cast("timestamp_ntz"))
    return F.when(secs.isNotNull(),
                  F.when(same_day <= limit, same_day)
                  .otherwise(F.timestamp_add("DAY", F.lit(-1), same_day)))


def start_of_hour(time: Column) -> Column:
    """The full hour of a time without zone.  ``date_trunc`` would go through
    the session's zone and move times that a clock change skips."""
    return F.timestamp_add("SECOND", -(F.minute(time) * 60 + F.second(time)), time)
