"""Scalar column functions: money and date parsing, labels, bins and record text.

Every function returns a ``Column`` built from built-in expressions, so it runs
inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "parse_money", "parse_date", "parse_timestamp", "format_date", "year_text",
    "month_text", "quarter_of", "weekday_name", "days_between", "substring_number",
    "regex_capture", "email_domain", "record", "record_field", "record_list", "record_list_field",
    "record_list_mean", "list_mean", "slug_path", "floor_to", "safe_ratio", "weighted_index",
    "case_label", "cut", "recode",
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money text such as ``$9.99 `` to an exact decimal; unparseable text gives NULL."""
    cleaned = F.trim(F.regexp_replace(col_of(c), r"[$,\s]", ""))
    return cleaned.try_cast(f"decimal({precision},{scale})")


def parse_date(c: Column | str, fmt: str | None = None) -> Column:
    """Text to date; text that is not a date (such as ``NULL``) gives NULL."""
    if fmt is None:
        return col_of(c).try_cast("date")
    return F.try_to_date(col_of(c), fmt)


def parse_timestamp(c: Column | str) -> Column:
    """ISO text (with a ``T`` or a space) to a zone-free timestamp, NULL when invalid."""
    return col_of(c).try_cast("timestamp_ntz")


_PARTS = {"year": "yyyy", "month": "MM", "hour": "HH", "year_month": "yyyy-MM",
          "day": "yyyy-MM-dd"}


def format_date(c: Column | str, part: str) -> Column:
    """A date part as text: ``year`` (2024), ``month`` (01-12), ``hour`` (00-23),
    ``year_month`` (2024-01) or ``day`` (2024-01-31)."""
    return F.date_format(col_of(c), _PARTS[part])


def year_text(c: Column | str) -> Column:
    """Four-digit year as text."""
    return format_date(c, "year")


def month_text(c: Column | str) -> Column:
    """Two-digit month as text."""
    return format_date(c, "month")


def quarter_of(c: Column | str, labelled: bool = False) -> Column:
    """Quarter as 1-4, or as ``Q1``-``Q4`` when ``labelled``."""
    q = F.quarter(col_of(c))
    return F.concat(F.lit("Q"), q.cast("string")) if labelled else q


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(col_of(c), "EEEE")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed number of days from ``start`` to ``end``."""
    return F.datediff(col_of(end), col_of(start))


def substring_number(c: Column | str, start: int, stop: int, to: str = "int") -> Column:
    """The number at 1-based positions ``start``..``stop`` (inclusive) of a text."""
    return F.substring(col_of(c).cast("string"), start, stop - start + 1).try_cast(to)


def regex_capture(c: Column | str, pattern: str, group: int = 1) -> Column:
    """A capture group of the first match; NULL when the text does not match."""
    text = col_of(c)
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def email_domain(c: Column | str) -> Column:
    """The text between the last ``@`` and a final ``.com``; any other address whole.

    The match is case-sensitive, so ``.COM`` keeps the address whole.
    """
    return F.regexp_replace(col_of(c), r"^.*@(.*)\.com$", "$1")


def record(c: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse record text with single or double quotes into a struct of ``fields``.

    Junk and empty text give NULL fields.
    """
    ddl = ", ".join(f"`{k}` {v}" for k, v in fields.items())
    return F.from_json(col_of(c), ddl, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def record_field(c: Column | str, name: str, dtype: str = "string") -> Column:
    """One field of a record written as text with single or double quotes.

    ``{'id': 1, 'name': "Smith's Yard"}`` gives ``Smith's Yard`` for ``name``. Empty
    records, junk and missing fields give NULL.
    """
    parsed = F.from_json(col_of(c), f"`{name}` {dtype}",
                         {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return parsed.getField(name)


def record_list(c: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse text of a list of records into ``array<struct<fields>>``.

    Junk, cut-off text and Python's ``None`` give NULL.
    """
    ddl = ", ".join(f"`{k}`: {v}" for k, v in fields.items())
    return F.from_json(col_of(c), f"array<struct<{ddl}>>",
                       {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def record_list_field(c: Column | str, name: str, dtype: str = "string") -> Column:
    """The field ``name`` of every record in list text, as an array (NULL for junk)."""
    return F.transform(record_list(c, {name: dtype}), lambda r: r.getField(name))


def record_list_mean(c: Column | str, name: str) -> Column:
    """Mean of a numeric field over the records of list text, skipping records without it.

    NULL for junk, an empty list, or a list where no record has the field.
    """
    return list_mean(F.array_compact(record_list_field(c, name, "double")))


def list_mean(values: Column | str) -> Column:
    """Mean of a numeric array without NULL elements; NULL for an empty or NULL array."""
    arr = col_of(values)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(arr).cast("double"))


def slug_path(c: Column | str, prefix: str = "", suffix: str = "") -> Column:
    """Replace every space with ``_`` and wrap the text in ``prefix`` and ``suffix``."""
    return F.concat(F.lit(prefix), F.replace(col_of(c), F.lit(" "), F.lit("_")), F.lit(suffix))


def floor_to(c: Column | str, width: int) -> Column:
    """Round down to a multiple of ``width`` (1987 -> 1980 for width 10)."""
    return (F.floor(col_of(c) / F.lit(width)) * F.lit(width)).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def weighted_index(weights: Mapping[str, float]) -> Column:
    """Sum of ``column * weight`` in the given order."""
    terms = [col_of(name) * F.lit(float(w)) for name, w in weights.items()]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def case_label(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """The value of the first true condition; ``default`` (NULL if not given) otherwise."""
    out = None
    for cond, value in branches:
        value_col = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value_col) if out is None else out.when(cond, value_col)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(default))
    return out


def cut(c: Column | str, breaks: Sequence[float], labels: Sequence[str]) -> Column:
    """Label the bins ``[breaks[i], breaks[i+1])``; values outside all bins get NULL."""
    if len(labels) != len(breaks) - 1:
        raise ValueError("cut needs one label per bin")
    x = col_of(c)
    return case_label([((x >= lo) & (x < hi), lab)
                       for lo, hi, lab in zip(breaks[:-1], breaks[1:], labels)])


def recode(c: Column | str, mapping: Mapping[object, object], keep_unmatched: bool = False) -> Column:
    """Map values through a dictionary; misses become NULL, or stay when ``keep_unmatched``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.try_element_at(F.create_map(*pairs), col_of(c))
    return F.coalesce(mapped, col_of(c)) if keep_unmatched else mapped
