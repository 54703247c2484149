"""Parsing of batch-time text such as ``2025-06-20 3:03:30``.

The text is trimmed of the five space characters, must then be a four-digit
year and one- or two-digit month, day, hour, minute and second, and must name
a real calendar date and a time from 00:00:00 to 23:59:59. The result is a
``timestamp_ntz`` (wall-clock time, no zone shift).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.names import trim_ws

# Shape of a batch time after trimming.
TS_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ingest_ts(c: Column | str) -> Column:
    """Lenient parse: the timestamp, or NULL when the text does not parse."""
    text = trim_ws(_col(c))
    # The cast alone would also accept dates without a time, fractions and "T".
    return F.when(text.rlike(TS_SHAPE), text.try_cast("timestamp_ntz"))


def ingest_ts_ok(c: Column | str) -> Column:
    """True when the text parses, false when it does not, NULL for NULL text."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_ingest_ts(c).isNotNull())


def bad_ingest_ts(c: Column | str) -> Column:
    """True for non-NULL text that does not parse (it would fail a strict load)."""
    return F.coalesce(~ingest_ts_ok(c), F.lit(False))
