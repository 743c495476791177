"""String, date and number formatting expressions.

Everything here returns a Column built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the four
# information separators U+001C..U+001F, which Java's \s leaves alone.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"


def ustrip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's strip()."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def statement_code(file_name: Column | str) -> Column:
    """Statement code: the file name with every '.xlsx' removed."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.replace(c, F.lit(".xlsx"), F.lit(""))


# Accepted date texts; the whole text must match one of them.
#   yyyy/MM/dd   yyyy-MM-dd   yyyy-MM-dd HH:mm:ss   yyyy年M月d日
_DATE_TEXT = (
    r"^([0-9]{4})(?:/([0-9]{2})/([0-9]{2})"
    r"|-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?"
    r"|年([0-9]{1,2})月([0-9]{1,2})日)\z"
)


def parse_date_text(text: Column | str) -> Column:
    """Parse a date text into TIMESTAMP_NTZ, or null when it matches no pattern.

    Calendar-invalid values such as 2025/02/30 are null as well.
    """
    t = F.col(text) if isinstance(text, str) else text

    def grp(i: int) -> Column:
        g = F.regexp_extract(t, _DATE_TEXT, i)
        return F.when(g != "", g.cast("int"))

    ok = t.rlike(_DATE_TEXT)
    year = grp(1)
    month = F.coalesce(grp(2), grp(4), grp(9))
    day = F.coalesce(grp(3), grp(5), grp(10))
    hour = F.coalesce(grp(6), F.lit(0))
    minute = F.coalesce(grp(7), F.lit(0))
    second = F.coalesce(grp(8), F.lit(0))
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)"))
    return F.when(ok, ts)


def money_yen(value: Column | str) -> Column:
    """'¥' + value rounded half-even to whole yen with ',' grouping; null stays null.

    Rounding comes first, and adding zero turns a negative zero into zero, so
    a small refund that rounds away prints as '¥0', not '¥-0'.
    """
    v = F.col(value) if isinstance(value, str) else value
    whole = F.bround(v, 0) + F.lit(0)
    return F.when(v.isNotNull(), F.concat(F.lit("¥"), F.format_number(whole, 0)))


def money_exact(value: Column | str) -> Column:
    """'¥' + value with ',' grouping and up to two decimals; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.concat(F.lit("¥"), F.call_function("format_number", v, F.lit("#,##0.##"))))


def money_jpy(value: Column | str) -> Column:
    """Unrounded amount with ',' grouping, up to two decimals, then ' JPY'."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.concat(F.call_function("format_number", v, F.lit("#,##0.##")), F.lit(" JPY")))


def percent_text(value: Column | str) -> Column:
    """One decimal, half-even, no grouping, then '%'; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.concat(F.replace(F.format_number(v, 1), F.lit(","), F.lit("")), F.lit("%")))


def period_text(start: Column | str, end: Column | str, with_time: bool) -> Column:
    """'start to end' as dates, or as full timestamps; null when start is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    fmt = "yyyy-MM-dd HH:mm:ss" if with_time else "yyyy-MM-dd"
    return F.when(s.isNotNull(), F.concat_ws(" to ", F.date_format(s, fmt), F.date_format(e, fmt)))


def answer_kind(answer: Column | str) -> Column:
    """'accept' for y, 'reject' for n (case-insensitive), else 'custom'.

    The answer must already be stripped; null is read as ''.
    """
    a = F.col(answer) if isinstance(answer, str) else answer
    low = F.lower(F.coalesce(a, F.lit("")))
    return F.when(low == "y", "accept").when(low == "n", "reject").otherwise("custom")


def strip_reasoning(content: Column | str) -> Column:
    """Drop a '<think>' block: keep the stripped text after the last '</think>'.

    Only when both tags occur; otherwise the text is unchanged.
    """
    c = F.col(content) if isinstance(content, str) else content
    both = c.contains("<think>") & c.contains("</think>")
    return F.when(both, ustrip(F.substring_index(c, "</think>", -1))).otherwise(c)
