"""Row-level retail expressions: log transform, events, benefit days and the train/test split."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, lit, log, when

# Added before the log transform so that it is defined for periods with zero sales.
LOG_OFFSET = 0.01

# Default first day of the hold-out period.
HOLDOUT_START = date(2016, 4, 24)

TRAIN, TEST = "train", "test"


def to_log_scale(value: Column, offset: float = LOG_OFFSET) -> Column:
    """Return ``ln(value + offset)``, or null where undefined, such as for negative net sales."""
    return log(value + offset)


def from_log_scale(value: Column, offset: float = LOG_OFFSET) -> Column:
    """Invert ``to_log_scale``, without clipping."""
    return exp(value) - offset


def event_flag(event_type: Column) -> Column:
    """Return 1 for an event, or 0 if the event type is null or the exact string ``None``."""
    return when(event_type != "None", 1).otherwise(0)


def value_for_state(columns: Mapping[str, str]) -> Column:
    """Return the value of the column mapped to the row's state, or 0 if null or unmapped."""
    state_values = [
        when(col("state_id") == state, col(name)) for state, name in columns.items()
    ]
    return coalesce(*state_values, lit(0))


def split_label(day: Column, cutoff: date = HOLDOUT_START) -> Column:
    """Return ``train`` before the cutoff, ``test`` on or after it, and null for a null date."""
    return when(day < lit(cutoff), TRAIN).when(day >= lit(cutoff), TEST)
