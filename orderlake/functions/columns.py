"""Column expressions shared by the jobs (all JVM-side, no Python UDFs).

Spark 4 runs with ANSI SQL on, where a bad cast raises; raw text from
sources is therefore converted with ``try_cast`` so that bad values become
NULL instead of failing a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col_or_expr(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_ts(c) -> Column:
    """ISO-8601 text to TIMESTAMP; offsets are converted, no zone means UTC, and text without a date is NULL."""
    text = col_or_expr(c)
    return F.when(text.rlike(r"^\s*\d{4}-\d"), text.try_cast("timestamp"))


def money(c) -> Column:
    """Amount text (``shopMoney.amount``) to decimal(18,2)."""
    return col_or_expr(c).try_cast(MONEY)


def json_object(text, schema: str) -> Column:
    """Text as a struct of ``schema``, or NULL when the text is not exactly one JSON object.

    A field of an unexpected type is NULL and leaves the others as they are. The text is parsed once,
    as a member that another member follows: that one is only found if nothing but members stands after the
    object. As the only content of an array it must be one value, so there are none of these either.
    """
    framed = F.concat(F.lit('{"content":'), col_or_expr(text), F.lit(',"complete":1}'))
    parsed = F.from_json(framed, f"struct<content: {schema}, complete: int>", {"allowSingleQuotes": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), col_or_expr(text), F.lit("]"))) == 1
    whole = F.filter(F.array(parsed), lambda x: (x["complete"] == 1) & alone)
    return F.get(F.transform(whole, lambda x: x["content"]), F.lit(0))


def record_hash(cols: list[str]) -> Column:
    """Hex SHA-256 of the named business columns.

    The columns are serialised as one JSON object with NULL fields kept, so
    ``(null, 'x')`` and ``('x', null)`` hash differently and equal content
    always hashes equally.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.sha2(payload, 256)


def greatest_ts(*cols) -> Column:
    """Greatest of several timestamps, ignoring NULLs."""
    return F.greatest(*[col_or_expr(c) for c in cols])


def minutes_between(start, end) -> Column:
    """(end - start) in minutes as double."""
    return (F.unix_micros(col_or_expr(end)) - F.unix_micros(col_or_expr(start))) / F.lit(60_000_000.0)


def hours_between(start, end) -> Column:
    return (F.unix_micros(col_or_expr(end)) - F.unix_micros(col_or_expr(start))) / F.lit(3_600_000_000.0)


def utc_day(c) -> Column:
    """UTC calendar day of a timestamp (session time zone is UTC)."""
    return F.to_date(col_or_expr(c))


def round_half_even(c, places: int = 4) -> Column:
    return F.bround(col_or_expr(c), places)


def safe_div(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col_or_expr(num).cast("double"), col_or_expr(den).cast("double"))


def uuid5(name, namespace_hex: str) -> Column:
    """Name-based (version 5) UUID of a text column, as canonical text.

    SHA-1 of namespace bytes followed by the UTF-8 name; the version nibble is
    set to 5 and the variant bits to RFC 4122, as the standard prescribes.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(col_or_expr(name), "UTF-8")))
    h = F.substring(digest, 1, 32)
    version = F.concat(F.lit("5"), F.substring(h, 14, 3))
    variant_nibble = F.lower(F.conv(
        ((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(F.lit(3))).bitwiseOR(F.lit(8))).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        version,
        F.concat(variant_nibble, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
