"""Column expressions for the project's text formats.

Three line formats travel between stages:

* log lines   ``user<0x01>item<0x01>extra``; trailing empty fields do not count,
* pair lines  ``a:b:n`` usually followed by a tab,
* served lines ``<prefix><item><TAB>id:score,id:score,...``.

All parsing here is built from JVM-side string functions so it stays inside
whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covisit.config import KEY_PREFIX

LOG_SEP = "\u0001"
# Characters 0x00-0x20 count as blanks around pair lines and counts.
_BLANKS = "[\\x00-\\x20]"
# Characters that would make a stored id ambiguous in pair files or served values.
PAIR_FILE_FORBIDDEN = "[:\\t\\r\\n]"
SERVING_FORBIDDEN = "[:,\\t\\r\\n]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- log lines ---------------------------------------------------------------


def log_line_body(line: str | Column) -> Column:
    """The line without its trailing 0x01 bytes (empty trailing fields do not count)."""
    return F.rtrim(_col(line), F.lit(LOG_SEP))


def log_fields(line: str | Column) -> Column:
    """Array of the line's fields after trailing 0x01 bytes are removed."""
    return F.split(log_line_body(line), LOG_SEP, -1)


def log_field_count(line: str | Column) -> Column:
    """Number of fields of a log line: 0 when nothing remains, else separators + 1."""
    body = log_line_body(line)
    return (
        F.when(body == F.lit(""), F.lit(0))
        .otherwise(F.size(F.split(body, LOG_SEP, -1)))
        .cast("int")
    )


# --- pair lines --------------------------------------------------------------


def strip_blanks(c: str | Column) -> Column:
    """Remove characters 0x00-0x20 from both ends."""
    return F.regexp_replace(_col(c), f"^{_BLANKS}+|{_BLANKS}+\\z", "")


def pair_fields(line: str | Column) -> Column:
    """Fields of a pair line: blanks stripped, trailing empty fields dropped, split at ':'."""
    body = F.regexp_replace(strip_blanks(line), ":+\\z", "")
    return F.split(body, ":", -1)


def pair_count(field: Column) -> Column:
    """A count field as a 64-bit integer; a non-integer value fails the job.

    The failure is explicit, so it does not depend on the session's ANSI mode.
    """
    text = strip_blanks(field)
    value = text.try_cast("bigint")
    return F.when(
        value.isNull() & text.isNotNull(),
        F.raise_error(F.concat(F.lit("pair count is not an integer: "), text)),
    ).otherwise(value)


def pair_line(a: str | Column, b: str | Column, n: str | Column) -> Column:
    """Format ``a:b:n`` followed by a tab, failing on ids that would not read back."""
    a, b = _col(a), _col(b)
    bad = a.rlike(PAIR_FILE_FORBIDDEN) | b.rlike(PAIR_FILE_FORBIDDEN)
    text = F.concat(a, F.lit(":"), b, F.lit(":"), _col(n).cast("string"), F.lit("\t"))
    return F.when(bad, F.raise_error(F.concat(F.lit("id not storable in a pair file: "), a, F.lit(" / "), b))).otherwise(text)


# --- serving records ---------------------------------------------------------


def serving_key(item: str | Column, prefix: str = KEY_PREFIX) -> Column:
    """Store key of an item; fails the job on an id that would corrupt served values."""
    item = _col(item)
    return F.when(
        item.rlike(SERVING_FORBIDDEN),
        F.raise_error(F.concat(F.lit("id not servable (contains ':', ',', tab or line break): "), item)),
    ).otherwise(F.concat(F.lit(prefix), item))


def serving_value(neighbors: str | Column) -> Column:
    """Pack an ordered array of (neighbor_id, score) structs as ``id:score,id:score``."""
    return F.array_join(
        F.transform(_col(neighbors), lambda n: F.concat(n["neighbor_id"], F.lit(":"), n["score"].cast("string"))),
        ",",
    )


def record_key(line: str | Column) -> Column:
    """Text before the first tab of a ``key<TAB>value`` line."""
    return F.substring_index(_col(line), "\t", 1)


def record_value(line: str | Column) -> Column:
    """Text after the first tab of a ``key<TAB>value`` line ('' when there is none)."""
    line = _col(line)
    pos = F.instr(line, "\t")
    return F.when(pos > 0, F.substr(line, pos + F.lit(1))).otherwise(F.lit(""))


def record_line(key: str | Column, value: str | Column) -> Column:
    """``key<TAB>value``."""
    return F.concat(_col(key), F.lit("\t"), _col(value))


def served_entries(value: str | Column) -> Column:
    """Split a packed value into an array of (neighbor_id, score) structs, in order.

    Each entry is split at its last ':'; the score is a 64-bit integer.
    """
    return F.transform(
        F.split(_col(value), ",", -1),
        lambda e: F.struct(
            F.regexp_extract(e, "^(.*):([^:]*)$", 1).alias("neighbor_id"),
            F.regexp_extract(e, "^(.*):([^:]*)$", 2).cast("bigint").alias("score"),
        ),
    )


def strip_prefix(key: str | Column, prefix: str = KEY_PREFIX) -> Column:
    """Item id of a store key: the key without its prefix."""
    key = _col(key)
    return F.when(key.startswith(prefix), F.substring(key, len(prefix) + 1, 1 << 30)).otherwise(key)
