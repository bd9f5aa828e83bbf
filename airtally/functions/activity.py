"""Daily or weekly subscriber activity encoded as a bit string such as `00101100`, most recent first.

Deduplicating and then sorting the active days takes two shuffles of one row per subscriber and day. A six-month bitmap
fits in three or four integers and is built in a single aggregation, regardless of the number of events per subscriber.
"""

from math import ceil

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    expr,
    instr,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
)

from airtally.periods import Period

_WORD_BITS = 64


def activity_pattern(date_col: str, period: Period, step_days: int = 1) -> Column:
    """Aggregate `date_col` into a bit string with a 1 for each step of `step_days` days that has activity.

    Steps count back from the end of the period. Dates must be within the period or null. The result is zero-padded.
    """
    step_index = f"int(datediff(DATE '{period.last}', {date_col}) DIV {step_days})"
    words = [
        f"bit_or(if({step_index} DIV {_WORD_BITS} = {word_index}, shiftleft(1L, {step_index} % {_WORD_BITS}), 0L))"
        for word_index in range(ceil(len(period) / step_days / _WORD_BITS))
    ]
    return expr(
        " || ".join(f"rpad(reverse(bin({word})), {_WORD_BITS}, '0')" for word in words)
    )


def active_steps(pattern: Column | str) -> Column:
    """Return the number of active steps."""
    return length(replace(pattern, lit("0")))


def idle_steps(pattern: Column | str) -> Column:
    """Return the number of steps since the most recent active step."""
    return instr(pattern, "1") - 1


def gaps(pattern: Column | str) -> Column:
    """Return an array of the distances, in steps, between successive active steps."""
    return transform(
        regexp_extract_all(pattern, lit("(10*+)(?=1)")), lambda run: length(run)
    )


def longest_run(pattern: Column | str) -> Column:
    """Return the length of the longest streak of active steps."""
    return length(array_max(regexp_extract_all(pattern, lit("(1+)"))))
