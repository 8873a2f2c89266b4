"""Call-time expressions: mixed-layout parsing, row offsets and zones.

Accepted local layouts, in the order they are tried (strptime notation):

    %Y-%m-%d %H:%M:%S    %Y-%m-%d %H:%M
    %m/%d/%Y %H:%M:%S    %m/%d/%Y %H:%M
    %m/%d/%y %H:%M:%S    %m/%d/%y %H:%M
    %m/%d/%y %I:%M %p    %m/%d/%Y %I:%M %p

The layouts differ in shape, so at most one shape fits a text; the text is
then split into fields and validated by ``try_make_timestamp*``.  Two-digit
years 00-68 mean 20xx and 69-99 mean 19xx.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmerge.functions.text import collapse_ws, edge_trim

# Year-first 24-hour layout, seconds optional.
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$"
# Month-first 24-hour layout with a four- or two-digit year, seconds optional.
_US24_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2}) [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$"
# Month-first 12-hour layout, no seconds, AM/PM in any case.
_US12_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2}) [0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]$"


def with_local_time(df: DataFrame, text_col: str, out_col: str = "local_time",
                    wall_col: str | None = None) -> DataFrame:
    """Add out_col: the local time (TIMESTAMP_NTZ) read from text_col, or NULL.

    With wall_col, also add the instant whose UTC wall clock equals that local
    time, built from the same fields (cheaper than taking it apart again).
    Built in stages so each intermediate value is computed once per row.
    """
    s = collapse_ws(edge_trim(F.col(text_col)))
    df = df.withColumn("_lt_s", s)
    s = F.col("_lt_s")
    shape = (F.when(s.rlike(_ISO_SHAPE), F.lit(1)).when(s.rlike(_US24_SHAPE), F.lit(2))
             .when(s.rlike(_US12_SHAPE), F.lit(3)))
    df = df.withColumns({"_lt_shape": shape, "_lt_p": F.split(s, r"[-/: ]")})
    df = df.withColumn("_lt_n", F.transform("_lt_p", lambda part: part.try_cast("int")))
    p = [F.get("_lt_n", i) for i in range(6)]
    shp = F.col("_lt_shape")
    two_digit = F.length(F.get(F.col("_lt_p"), 2)) == 2
    us_year = F.when(~two_digit, p[2]).when(p[2] < 69, p[2] + 2000).otherwise(p[2] + 1900)
    pm = F.upper(F.get(F.col("_lt_p"), 5)) == F.lit("PM")
    hour12 = F.when((p[3] >= 1) & (p[3] <= 12), (p[3] % 12) + F.when(pm, 12).otherwise(0))
    df = df.withColumns({
        "_lt_y": F.when(shp == 1, p[0]).otherwise(us_year),
        "_lt_mo": F.when(shp == 1, p[1]).otherwise(p[0]),
        "_lt_d": F.when(shp == 1, p[2]).otherwise(p[1]),
        "_lt_h": F.when(shp == 3, hour12).otherwise(p[3]),
        "_lt_mi": p[4],
        "_lt_sec": F.when(shp == 3, F.lit(0)).otherwise(F.coalesce(p[5], F.lit(0))),
    })
    ok = (shp.isNotNull() & (F.col("_lt_y") >= 1) & (F.col("_lt_h") <= 23)
          & (F.col("_lt_mi") <= 59) & (F.col("_lt_sec") <= 59))
    ts = F.try_make_timestamp_ntz(F.col("_lt_y"), F.col("_lt_mo"), F.col("_lt_d"), F.col("_lt_h"),
                                  F.col("_lt_mi"), F.col("_lt_sec"))
    df = df.withColumn(out_col, F.when(ok, ts))
    if wall_col:
        wall = F.try_make_timestamp(F.col("_lt_y"), F.col("_lt_mo"), F.col("_lt_d"), F.col("_lt_h"),
                                    F.col("_lt_mi"), F.col("_lt_sec"), F.lit("UTC"))
        df = df.withColumn(wall_col, F.when(ok, wall))
    return df.drop("_lt_s", "_lt_shape", "_lt_p", "_lt_n", "_lt_y", "_lt_mo", "_lt_d", "_lt_h", "_lt_mi",
                   "_lt_sec")


def wall_clock_as_utc(local_time: Column) -> Column:
    """The instant whose UTC wall clock equals a TIMESTAMP_NTZ local time."""
    lt = local_time
    return F.try_make_timestamp(F.year(lt), F.month(lt), F.dayofmonth(lt), F.hour(lt),
                                F.minute(lt), F.second(lt), F.lit("UTC"))


def row_offset(text: Column) -> Column:
    """Whole-hour GMT offset of a record: an integer from -23 to 23, else NULL."""
    t = edge_trim(text)
    h = F.when(t.rlike(r"^[+-]?[0-9]+$"), F.regexp_replace(t, r"^\+", "").try_cast("int"))
    return F.when((h >= -23) & (h <= 23), h)


def offset_label(hours: Column) -> Column:
    """Zone label of a whole-hour offset: 'UTC' for 0, else 'UTC-04:00' style."""
    sign = F.when(hours < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(hours == 0, F.lit("UTC")).otherwise(
        F.format_string("UTC%s%02d:00", sign, F.abs(hours)))


def shift_hours(ts: Column, hours: Column) -> Column:
    """Move an instant by a whole number of hours (exact, zone independent)."""
    return F.timestamp_micros(F.unix_micros(ts) + hours.cast("long") * F.lit(3_600_000_000))


@dataclass(frozen=True)
class ZoneRule:
    """How local times without a row offset are moved to UTC.

    kind is 'fixed' (a whole-hour offset), 'named' (an IANA zone with its
    daylight rules) or 'utc' (the fallback for anything unrecognised).
    """
    label: str
    kind: str
    hours: int = 0
    name: str = "UTC"


def resolve_zone(zone: str | None) -> ZoneRule:
    """Resolve the configured default zone text.

    'UTC' followed by a signed integer hour is a fixed offset; other text
    starting with upper-case 'UTC' and holding a sign ('UTC+5:30', 'UTC-07:00')
    means UTC, as does lower-case 'utc-7' or an unknown zone name.
    """
    label = zone or ""
    text = label.strip()
    if re.match("UTC.*[+-]", text):
        offset = re.fullmatch("UTC *([+-][0-9]{1,2})", text)
        fixed = offset and abs(int(offset[1])) <= 23
        return ZoneRule(label, "fixed", hours=int(offset[1])) if fixed else ZoneRule(label, "utc")
    return ZoneRule(label, "named", name=text) if text in available_timezones() else ZoneRule(label, "utc")


def to_utc(local_utc_wall: Column, rule: ZoneRule) -> Column:
    """Move a local wall-clock time (held as a UTC instant) to UTC by a zone rule.

    In a daylight-saving gap or overlap the offset before the transition applies.
    """
    if rule.kind == "fixed":
        return shift_hours(local_utc_wall, F.lit(-rule.hours))
    if rule.kind == "named":
        return F.to_utc_timestamp(local_utc_wall, rule.name)
    return local_utc_wall


def utc_minute_text(secs: Column) -> Column:
    """'yyyy-MM-dd HH:mm' in UTC of an instant given as unix seconds (see with_unix_seconds).

    Taking the seconds rather than the timestamp keeps the time expression
    referenced once, so plans built on a long derivation of the time stay small.
    """
    days = F.floor(secs / 86400).cast("int")
    sod = secs - days.cast("long") * 86400
    date_txt = F.date_from_unix_date(days).cast("string")
    return F.format_string("%s %02d:%02d", date_txt, (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """end minus start in whole seconds, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(
        -F.floor(-diff / 1_000_000)).cast("long")


def utc_date_text(ts: Column) -> Column:
    """'yyyy-MM-dd' of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")).cast("string")
