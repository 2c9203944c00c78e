"""Column expressions that interpret one line of a tab-separated search log.

A log line is ``key<TAB>value``: the key is the user key, the value holds the
ragged fields query, query time, item rank and click URL.  Every helper here is
a built-in Spark expression, so it runs inside whole-stage code generation and
is evaluated where the data lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
BYTE_ORDER_MARK = "\ufeff"

# A valid user key: one or more ASCII digits and nothing else.  \A and \z anchor
# the whole string; '$' would also accept a key ending in a line terminator.
VALID_KEY_PATTERN = r"\A[0-9]+\z"

# A query time of the exact shape 'YYYY-MM-DD HH:MM:SS' (ASCII digits).
QUERY_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A line with a web address that counts as '.com'-like: http:// or https:// in
# lower case, then at least one character, then 'com'.  The dot before 'com' is
# any character, so 'telecom.example.net' matches too.  The pattern spans the
# whole line, and a dot matches none of LF, CR, NEL, LINE SEPARATOR and
# PARAGRAPH SEPARATOR, so a line holding one of them is never a com line.
COM_LINE_PATTERN = r"\A.*https?://.+com.*\z"

_MAX_LENGTH = 2**31 - 1


def _rest() -> Column:
    return F.lit(_MAX_LENGTH)


def is_hidden_file(name: Column) -> Column:
    """True for file names a directory reader skips: those starting with '_' or '.'."""
    return name.startswith("_") | name.startswith(".")


def is_visible_file(name: Column) -> Column:
    return ~is_hidden_file(name)


def clean_log_line(line: Column, line_no: Column) -> Column:
    """The line as a text reader returns it.

    A byte-order mark is dropped from the first line of a file and one
    trailing carriage return from any line.  Nothing else changes.  Written as
    one substring with computed bounds, so it stays cheap when Spark inlines it
    into the filters it pushes into the scan.
    """
    bom = ((line_no == 1) & line.startswith(BYTE_ORDER_MARK)).cast("int")
    cr = line.endswith("\r").cast("int")
    return line.substr(bom + 1, F.length(line) - bom - cr)


def line_key(line: Column, sep: str = TAB) -> Column:
    """Text before the first separator, or the whole line when it has none."""
    return F.substring_index(line, sep, 1)


def line_value(line: Column, sep: str = TAB) -> Column:
    """Text after the first separator, later ones included; '' when there is none."""
    at = F.instr(line, sep)
    return F.when(at == 0, F.lit("")).otherwise(line.substr(at + len(sep), _rest()))


def is_valid_key(key: Column) -> Column:
    return key.rlike(VALID_KEY_PATTERN)


def _trailing_tabs_removed(value: Column) -> Column:
    return F.rtrim(value, F.lit(TAB))


def split_fields(value: Column) -> Column:
    """Split a value on tabs the way java.lang.String.split does.

    Inner empty fields stay, trailing empty fields are dropped, a non-empty
    value made only of tabs gives an empty list and the empty value gives [''].
    """
    trimmed = _trailing_tabs_removed(value)
    return F.when(
        (value != "") & (trimmed == ""), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, TAB, -1))


def has_fields(value: Column) -> Column:
    """True when split_fields(value) is not empty, computed without splitting.

    Only a non-empty value made entirely of tabs has no fields.  Filters are
    pushed into the scan with their inputs inlined, so a filter must stay this
    cheap rather than test the size of the split list.
    """
    return (value == "") | (_trailing_tabs_removed(value) != "")


def field_count(value: Column) -> Column:
    """Size of split_fields(value), computed without building the array."""
    trimmed = _trailing_tabs_removed(value)
    tabs = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(TAB), F.lit("")))
    return F.when((value != "") & (trimmed == ""), F.lit(0)).otherwise(tabs + 1).cast("int")


def is_click(n_fields: Column) -> Column:
    """A click is a record with exactly four fields, whatever they hold."""
    return n_fields == 4


def record_without_field(fields: Column, index: int = 1) -> Column:
    """The fields without the one at 0-based ``index``, joined by tabs."""
    if index < 0:
        raise ValueError("the field index must not be negative")
    before = F.slice(fields, 1, index) if index > 0 else F.array().cast("array<string>")
    return F.concat_ws(TAB, before, F.slice(fields, index + 2, F.size(fields)))


def record_without_time(fields: Column) -> Column:
    """The fields without the second one (the query time), joined by tabs."""
    return record_without_field(fields, 1)


def query_day(query_time: Column) -> Column:
    """First ten characters of a well-shaped query time, else null."""
    return F.when(query_time.rlike(QUERY_TIME_PATTERN), F.substring(query_time, 1, 10))


def is_com_line(line: Column) -> Column:
    """True when the line holds a .com-like web address and no line terminator.

    Spark repeats the cleaning of the line for every use of it in a filter, so
    one pattern decides both.
    """
    return line.contains("://") & line.rlike(COM_LINE_PATTERN)


def same_user(key: Column, user_id: Column) -> Column:
    """Keys compared ignoring case (both lower-cased), without trimming."""
    return F.lower(key) == F.lower(user_id)


def query_timestamp(query_time: Column) -> Column:
    """The query time without a time zone, or null if it is malformed or no real date and time.

    Spark copies this expression, and those it is made of, into filters that it
    pushes into the scan.  The text is therefore named once here, inside a list
    of one, or each line would be cut into fields for every use of it.
    """

    def parsed(text: Column) -> Column:
        well_formed = text.rlike(QUERY_TIME_PATTERN) & ~text.startswith("0000")
        return F.when(well_formed, text.try_cast("timestamp_ntz"))

    return F.get(F.transform(F.array(query_time), parsed), F.lit(0))


def week_start(at: Column) -> Column:
    """The Monday of the calendar week that a time without a zone falls in."""
    return F.date_sub(F.next_day(F.to_date(at), "Mon"), 7)


def minutes(length: float) -> Column:
    """An interval of so many minutes."""
    return F.make_dt_interval(secs=F.lit(length * 60).cast("decimal(18,6)"))


def epoch_seconds(at: Column) -> Column:
    """Seconds from the start of 1970 to a time without a zone, every day having 24 hours."""
    days = F.date_diff(F.to_date(at), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86_400 + F.hour(at) * 3_600 + F.minute(at) * 60 + F.second(at)
