"""Column expressions: value selection, alarm names, name stems and table names.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value kinds of a reading.
KIND_ANALOG, KIND_DIGITAL, KIND_LITERAL = 1, 2, 3

# Remarks, compared exactly when grading and ignoring case when routing.
REMARK_WARN, REMARK_FAULT, REMARK_METER = "warn", "fault", "em"


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_extract(text, r"^-?([0-9.]*)", 1)
    digits = F.regexp_replace(F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+", ""), r"0+$", "")
    return F.length(digits)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element array transform)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _java_style(d: Column, sci: Column) -> Column:
    """Print ``d`` from its ``%e`` rendering ``sci`` the way Java prints doubles."""
    parts = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    split = F.struct(
        F.regexp_extract(sci, parts, 1).alias("sign"),
        F.regexp_replace(
            F.concat(F.regexp_extract(sci, parts, 2), F.regexp_extract(sci, parts, 3)), r"(?<=.)0+$", ""
        ).alias("digits"),
        F.regexp_extract(sci, parts, 4).cast("int").alias("exp"),
    )

    def render(t):
        sign, digits, exp = t["sign"], t["digits"], t["exp"]
        n = F.length(digits)
        head = F.substring(F.rpad(digits, F.greatest(exp + 1, F.lit(1)), "0"), F.lit(1), exp + 1)
        tail = F.when(n > exp + 1, F.substring(digits, exp + 2, F.lit(1000))).otherwise(F.lit("0"))
        plain = F.when(exp >= 0, F.concat(sign, head, F.lit("."), tail)).otherwise(
            F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        )
        rest = F.when(n > 1, F.substring(digits, F.lit(2), F.lit(1000))).otherwise(F.lit("0"))
        scientific = F.concat(sign, F.substring(digits, 1, 1), F.lit("."), rest, F.lit("E"), exp.cast("string"))
        magnitude = F.abs(d)
        return F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(scientific)

    return _bind(split, render)


def double_text(c: Column) -> Column:
    """A double printed as the shortest decimal that reads back to it.

    Plain for magnitudes in [0.001, 10^7) with at least one digit after the point,
    otherwise mantissa ``E`` exponent, as Java prints doubles. Spark's cast gives
    that form, but on some Java versions with a digit or two more than needed when
    it prints 16 or more significant digits. Those rare values take the first of
    these renderings that reads back to the same double: 15 digits rounded (trailing
    zeros dropped, which also yields every shorter form), 16 digits rounded, 16
    digits cut, 17 digits rounded; the cast's own text is the last resort.
    """
    text = c.cast("string")

    def shortest(r17):
        cut16 = F.regexp_replace(r17, r"^(-?[0-9]\.[0-9]{14})[0-9]*(e.*)$", "$1$2")
        candidates = F.array(F.format_string("%.14e", c), F.format_string("%.15e", c), cut16, r17)
        return F.element_at(F.filter(candidates, lambda x: x.cast("double") == c), 1)

    slow = _bind(_bind(F.format_string("%.16e", c), shortest), lambda sci: F.coalesce(_java_style(c, sci), text))
    # Sixteen significant digits need at least 17 characters; the length test keeps the
    # digit count (regular expressions) off the common short texts.
    long_text = (F.length(text) >= 17) & (_significant_digits(text) >= 16)
    return F.when(long_text, slow).otherwise(text)


def select_value(kind: Column, analog: Column, digital: Column, literal: Column) -> Column:
    """The reading's value as text, chosen by its kind; unset fields count as wire defaults."""
    return (
        F.when(kind == KIND_ANALOG, double_text(F.coalesce(analog, F.lit(0.0))))
        .when(kind == KIND_DIGITAL, F.coalesce(digital, F.lit(0)).cast("string"))
        .when(kind == KIND_LITERAL, F.coalesce(literal, F.lit("")))
    )


def is_alarm_remark(remark: Column) -> Column:
    """Routing test: ``warn`` or ``fault`` in any letter case, never trimmed; null is a detail."""
    return F.coalesce(F.lower(remark).isin(REMARK_WARN, REMARK_FAULT), F.lit(False))


def alarm_stem(name: Column) -> Column:
    """The text before the last ``_``, or all of it when there is none."""
    return F.regexp_replace(name, r"_[^_]*\z", "")


def strip_index(name: Column) -> Column:
    """The name without trailing ASCII digits; null gives ''."""
    return F.coalesce(F.regexp_replace(name, r"[0-9]+\z", ""), F.lit(""))


def warn_level(name: Column, value: Column) -> Column:
    """Level of a warning bit: suffix _3 is level 1, _2 level 2, _1 level 3, when the value is '1'."""
    stem = alarm_stem(name)
    active = F.coalesce(value == F.lit("1"), F.lit(False))
    return (
        F.when(active & (name == F.concat(stem, F.lit("_3"))), F.lit("1"))
        .when(active & (name == F.concat(stem, F.lit("_2"))), F.lit("2"))
        .when(active & (name == F.concat(stem, F.lit("_1"))), F.lit("3"))
        .otherwise(F.lit("0"))
    )


def alarm_name_and_level(remark: Column, name: Column, value: Column) -> tuple[Column, Column]:
    """Alarm name and level of an alarm reading.

    ``warn`` derives both from the name suffix and the value; ``fault`` passes the
    name and the value through; any other spelling gives name '' and level '0'.
    """
    alarm_name = (
        F.when(remark == REMARK_WARN, alarm_stem(name))
        .when(remark == REMARK_FAULT, name)
        .otherwise(F.lit(""))
    )
    alarm_level = (
        F.when(remark == REMARK_WARN, warn_level(name, value))
        .when(remark == REMARK_FAULT, value)
        .otherwise(F.lit("0"))
    )
    return alarm_name, alarm_level


def is_active_level(level: Column) -> Column:
    """An alarm level is active when it is neither null nor '0'."""
    return level.isNotNull() & (level != F.lit("0"))


def join_name(*parts: Column) -> Column:
    """A per-device table name: the parts joined by ``_``; a null part prints as ``null``."""
    return F.concat_ws("_", *[F.coalesce(c, F.lit("null")) for c in parts])


MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


# Days since 1970 of the first and last date with a four-digit year.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session time zone.

    Null for clocks outside the years 1 to 9999, so one broken clock can't stop a job.
    """
    day = F.floor(ts_ms / F.lit(MS_PER_DAY))
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.cast("int")))


def decimal_number(text: Column) -> Column:
    """Text read as a finite decimal number, else null.

    Spaces around it are allowed; ``NaN``, ``Infinity``, hexadecimal and type suffixes are not numbers.
    """
    value = F.when(text.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)
