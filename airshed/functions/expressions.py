"""Scalar column expressions: time parsing, labels, reading ids, rounding, flags.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Callers pin the session zone to UTC (``airshed.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Observation times look like 2025-06-14T15:45; ingest stamps like 2025-06-14T15:50:19Z.
OBSERVED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm"
INGESTED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# European AQI bands: upper bound (inclusive) and label; above the last bound is
# "Extremely poor", and a missing index is "Unknown".
AQI_BANDS = [(20, "Good"), (40, "Fair"), (60, "Moderate"), (80, "Poor"), (100, "Very poor")]
AQI_TOP_LABEL = "Extremely poor"
UNKNOWN = "Unknown"
AQI_LABELS = [label for _, label in AQI_BANDS] + [AQI_TOP_LABEL, UNKNOWN]
# Bands counted as unhealthy in the headline figures.
UNHEALTHY_AQI_LABELS = ["Poor", "Very poor", "Extremely poor"]

# Temperature bands in degrees C: upper bound (exclusive) and label; from 30 up it is "Hot".
TEMPERATURE_BANDS = [(0, "Freezing"), (10, "Cold"), (20, "Mild"), (30, "Warm")]
TEMPERATURE_TOP_LABEL = "Hot"

# WHO PM2.5 guideline values in micrograms per cubic metre, applied to single hours.
WHO_PM25_24H = 15.0
WHO_PM25_ANNUAL = 5.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_observed_at(c: Column | str) -> Column:
    """Observation time in exactly ``yyyy-MM-dd'T'HH:mm``; any other text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(OBSERVED_AT_FORMAT))


def parse_ingested_at(c: Column | str) -> Column:
    """Ingest stamp in exactly ``yyyy-MM-dd'T'HH:mm:ss'Z'``; any other text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(INGESTED_AT_FORMAT))


def aqi_category(aqi: Column | str) -> Column:
    """Label a European AQI value. Bounds are inclusive; negative values are Good."""
    aqi = _col(aqi)
    expr = F.when(aqi.isNull(), F.lit(UNKNOWN))
    for bound, label in AQI_BANDS:
        expr = expr.when(aqi <= bound, F.lit(label))
    return expr.otherwise(F.lit(AQI_TOP_LABEL))


def temperature_band(temp: Column | str) -> Column:
    """Label a temperature. Bounds are exclusive; NULL is Unknown."""
    temp = _col(temp)
    expr = F.when(temp.isNull(), F.lit(UNKNOWN))
    for bound, label in TEMPERATURE_BANDS:
        expr = expr.when(temp < bound, F.lit(label))
    return expr.otherwise(F.lit(TEMPERATURE_TOP_LABEL))


def reading_id(city: Column | str = "city", observed_at: Column | str = "observed_at") -> Column:
    """Lower-case hex MD5 of ``city|yyyy-MM-dd HH:mm:ss+00`` (the timestamp's UTC text form).

    NULL when the city or the time is NULL.
    """
    text = F.concat(
        _col(city),
        F.lit("|"),
        F.date_format(_col(observed_at), "yyyy-MM-dd HH:mm:ss"),
        F.lit("+00"),
    )
    return F.md5(F.encode(text, "UTF-8"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero, as ``round(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.round(_col(c) * scale, 0) / scale


# Measures are averaged as decimals with this many places, so a rounded mean is
# rounded on the exact mean of the values as written, not on a float sum whose
# last bits depend on the order of addition.
MEAN_SCALE = 8


def rounded_mean(c: Column | str, digits: int, half_even: bool = False) -> Column:
    """Mean of the non-NULL values rounded to ``digits`` decimals, computed exactly.

    Ties go away from zero, or to even with ``half_even``. A group with a value
    that does not fit DECIMAL(18, 8) gets the mean of its doubles instead.
    """
    from pyspark.sql.types import DecimalType

    as_decimal = _col(c).try_cast(DecimalType(18, MEAN_SCALE))
    rounding = F.bround if half_even else F.round
    plain = rounding(F.avg(_col(c).cast("double")), digits)
    return F.when(F.count(as_decimal) == F.count(_col(c)), rounding(F.avg(as_decimal), digits).cast("double")).otherwise(plain)


def clean_number(c: Column | str) -> Column:
    """Text or number to DOUBLE; junk, overflow and NaN become NULL."""
    v = _col(c).try_cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def who_flags(pm25: Column | str = "pm2_5") -> dict[str, Column]:
    """WHO guideline flags on single hourly PM2.5 values; a missing value is False."""
    pm25 = _col(pm25)
    return {
        "pm25_exceeds_who_24h": F.coalesce(pm25 > F.lit(WHO_PM25_24H), F.lit(False)),
        "pm25_exceeds_who_annual": F.coalesce(pm25 > F.lit(WHO_PM25_ANNUAL), F.lit(False)),
    }


def calendar_parts(ts: Column | str = "observed_at") -> dict[str, Column]:
    """UTC calendar parts of a timestamp: ISO date text, month, month name, hour, weekday."""
    ts = _col(ts)
    return {
        "date": F.date_format(ts, "yyyy-MM-dd"),
        "month": F.month(ts),
        "month_name": F.date_format(ts, "MMM"),
        "hour": F.hour(ts),
        "weekday": F.date_format(ts, "EEEE"),
    }


def utc_day(ts: Column | str = "observed_at") -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def day_range_filter(df: DataFrame, start, end, ts: str = "observed_at") -> DataFrame:
    """Keep rows whose UTC day lies in [start, end], both inclusive.

    Written as a half-open range on the raw timestamp so the predicate reaches
    the Parquet scan; ``None`` leaves that side open.
    """
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts) >= F.to_timestamp(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col(ts) < F.to_timestamp(F.date_add(F.to_date(F.lit(str(end))), 1)))
    return df.where(cond)
