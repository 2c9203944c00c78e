"""Column expressions for plain text: line splitting and tokenizing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.logline import BYTE_ORDER_MARK

# Token delimiters: space, tab, LF, CR and form feed, the default delimiter set
# of java.util.StringTokenizer.  Vertical tab, no-break space and U+2028 are
# ordinary token characters.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"

# A line break: CR LF together, a lone CR or a lone LF.
LINE_BREAK_PATTERN = "\\r\\n|\\r|\\n"

PATTERNS_PER_BLOCK = 50


def tokens(text: Column) -> Column:
    """Array of the maximal runs of non-delimiter characters, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def strip_leading_bom(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.lit(2**31 - 1))).otherwise(
        text
    )


def body_lines(body: Column) -> Column:
    """Array of the lines of a body; k line breaks give k + 1 lines."""
    return F.split(strip_leading_bom(body), LINE_BREAK_PATTERN, -1)


def remove_patterns(text: Column, patterns: list[str]) -> Column:
    """Delete every match of each pattern in turn, in list order.

    Each pattern is a replacement of its own in the plan, so a task compiles it
    once and not for every text.  Replacements are nested in blocks of
    ``PATTERNS_PER_BLOCK``; a longer list folds each text over its blocks, which
    keeps the plan shallow however long the list is.
    """
    kept = [p for p in patterns if p != ""]
    blocks = [kept[i : i + PATTERNS_PER_BLOCK] for i in range(0, len(kept), PATTERNS_PER_BLOCK)]

    def without(left: Column, block: list[str]) -> Column:
        return reduce(lambda rest, pattern: F.regexp_replace(rest, pattern, ""), block, left)

    if len(blocks) <= 1:
        return without(text, kept)

    def step(left: Column, number: Column) -> Column:
        return reduce(
            lambda cases, i: cases.when(number == i, without(left, blocks[i])), range(1, len(blocks)),
            F.when(number == 0, without(left, blocks[0])),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(blocks) - 1)), text, step)
