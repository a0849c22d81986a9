"""Rules for turning a click message text ``user_id;epoch_ms`` into a click.

The user id is the text before the first ``;``, kept exactly as written
(whitespace, case, padding and Unicode all count; it may be empty). The time
field runs from the first ``;`` to the next ``;`` or the end; further fields
are ignored. The time field must be an optional sign followed by ASCII
digits and nothing else, must fit in a signed 64-bit integer, and must lie in
the timestamp range 0001-01-01 .. 9999-12-31T23:59:59.999 UTC.

A line that breaks a rule is not a click; ``reject_reason`` names the first
rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of a click time in epoch ms:
# 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999

# Optional sign, then ASCII digits to the very end (\z, so a trailing line
# break does not pass the way it would with $).
TIME_FIELD_PATTERN = r"\A[+-]?[0-9]+\z"

# Reasons a message text is rejected, in the order they are tested.
NULL_VALUE = "null_value"
NO_SEPARATOR = "no_separator"
BAD_TIME = "bad_time"
OUT_OF_RANGE = "out_of_range"


def user_id_of(value: Column) -> Column:
    """Text before the first ``;``."""
    return F.substring_index(value, ";", 1)


def time_field_of(value: Column) -> Column:
    """Text after the first ``;`` up to the next ``;`` or the end."""
    return F.substring_index(F.substring_index(value, ";", 2), ";", -1)


def is_click_line(value: Column) -> Column:
    """True when the message text is a valid click line.

    The regular expression runs once, on the short time field only; the
    projection that follows casts the same field without re-validating it.
    """
    field = time_field_of(value)
    return (value.contains(";") & field.rlike(TIME_FIELD_PATTERN)
            & field.try_cast("bigint").between(MIN_EVENT_MS, MAX_EVENT_MS))


def time_ms_of(value: Column) -> Column:
    """The click time in epoch ms of a line that passed ``is_click_line``."""
    return time_field_of(value).try_cast("bigint")


def reject_reason(value: Column, time_field: Column | None = None) -> Column:
    """Why a message text is not a click, or null when it is one; ``time_field`` if it is at hand."""
    field = time_field_of(value) if time_field is None else time_field
    well_formed = field.rlike(TIME_FIELD_PATTERN)
    number = field.try_cast("bigint")
    return (F.when(value.isNull(), F.lit(NULL_VALUE))
            .when(~value.contains(";"), F.lit(NO_SEPARATOR))
            .when(~well_formed, F.lit(BAD_TIME))
            .when(number.isNull() | ~number.between(MIN_EVENT_MS, MAX_EVENT_MS),
                  F.lit(OUT_OF_RANGE)))
