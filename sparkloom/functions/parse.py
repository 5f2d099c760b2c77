"""Parsers for the dirty fields of the input tables, as column expressions.

Each parser returns NULL for input it cannot read instead of failing the task
(Spark runs with ANSI mode on, where a bad cast throws).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2005-10-04T00:00:00Z in epoch seconds: the monitored day of the child-safety data.
MONITORED_DAY_EPOCH = 1128384000

# H or HH (0-23), colon, MM, colon, SS, then optionally a dot and 0-3 fraction digits.
_TIME_OF_DAY = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])(\.([0-9]{0,3}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_port(addr) -> Column:
    """Text before the last dot (``10.1.2.3.4431`` -> ``10.1.2.3``); NULL without a dot."""
    addr = _col(addr)
    return F.when(addr.contains("."), F.regexp_extract(addr, r"^(.*)\.", 1))


def time_of_day_ts(time, day_epoch: int = MONITORED_DAY_EPOCH) -> Column:
    """A time of day on a fixed day as a UTC timestamp.

    The fraction is right-padded to milliseconds: ``09:00:01.`` and
    ``09:00:01`` read as .000 and ``09:00:01.5`` as .500. Invalid, empty or
    NULL times give NULL.
    """
    time = _col(time)
    hour = F.regexp_extract(time, _TIME_OF_DAY, 1)
    valid = time.rlike(_TIME_OF_DAY) & (hour.try_cast("int") <= 23)
    minute = F.regexp_extract(time, _TIME_OF_DAY, 2).try_cast("bigint")
    second = F.regexp_extract(time, _TIME_OF_DAY, 3).try_cast("bigint")
    millis = F.rpad(F.regexp_extract(time, _TIME_OF_DAY, 5), 3, "0").try_cast("bigint")
    micros = ((F.lit(day_epoch) + hour.try_cast("bigint") * 3600 + minute * 60 + second) * 1000 + millis) * 1000
    return F.when(valid, F.timestamp_micros(micros))


def yyyymmdd_date(num) -> Column:
    """A ``yyyyMMdd`` number as a date; NULL unless it names a real calendar day."""
    num = _col(num)
    text = num.cast("string")
    parsed = F.call_function("try_to_date", text, F.lit("yyyyMMdd"))
    real = num.between(10000101, 99991231) & (F.date_format(parsed, "yyyyMMdd") == text)
    return F.when(real, parsed)


def signed_byte(b) -> Column:
    """A one-byte binary value as a signed 8-bit integer (-128..127)."""
    unsigned = F.conv(F.hex(_col(b)), 16, 10).try_cast("int")
    return F.when(unsigned > 127, unsigned - 256).otherwise(unsigned)
