"""Forecast of the units that each category sells a day, for stock planning."""

from __future__ import annotations

import datetime as dt
from statistics import fmean

from pyspark.sql import DataFrame, functions as F

#: A category's level is its mean over this many days before the forecast.
LEVEL_DAYS = 56
#: A year of whole weeks, so that the day a year before is the same weekday.
YEAR_DAYS = 364
#: The season of a day is taken from this many days around it, a year before.
SEASON_DAYS = 15


def daily_units(sales_with_category: DataFrame) -> DataFrame:
    """Units per category and sale date; sales without either are left out."""
    return (sales_with_category.where(F.col("category").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("category", "sale_date").agg(F.sum(F.col("quantity").cast("bigint")).alias("units")))


def day_factors(units: dict[dt.date, int], start: dt.date, days: int) -> dict[dt.date, float]:
    """How each day from ``start`` compares with a usual day of the weeks before it.

    ``units`` are the units of all categories together by date, all before ``start``.  The factor is
    that of the weekday over the last year, times that of the season: what was sold around the same
    date a year before, relative to the weeks that then came before.  Where the history is too short
    to tell, a factor is 1.
    """
    if not units:
        return {start + dt.timedelta(i): 1.0 for i in range(days)}
    first = min(units)

    def mean(begin: dt.date, length: int) -> float | None:
        """Mean of ``length`` days, or None if the history starts later or the days are not over."""
        if begin < first or begin + dt.timedelta(length) > start:
            return None
        return fmean(units.get(begin + dt.timedelta(i), 0) for i in range(length))

    def ratio(part: float | None, whole: float | None) -> float:
        return part / whole if part is not None and whole and part > 0 < whole else 1.0

    usual = mean(start - dt.timedelta(YEAR_DAYS), YEAR_DAYS)
    weekday = {}
    for i in range(7):
        last = start - dt.timedelta(i + 1)
        same = [units.get(last - dt.timedelta(7 * week), 0) for week in range(YEAR_DAYS // 7)]
        weekday[last.weekday()] = ratio(fmean(same), usual)
    before = mean(start - dt.timedelta(YEAR_DAYS + LEVEL_DAYS), LEVEL_DAYS)
    factors = {}
    for i in range(days):
        day = start + dt.timedelta(i)
        season = mean(day - dt.timedelta(YEAR_DAYS + SEASON_DAYS // 2), SEASON_DAYS)
        factors[day] = weekday[day.weekday()] * ratio(season, before)
    return factors


def forecast_daily_units(daily: DataFrame, start: dt.date, days: int = 31) -> DataFrame:
    """Units expected per category on each of ``days`` days from ``start``, beside those really sold.

    ``daily`` is the result of ``daily_units``.  The forecast uses earlier dates only: each
    category's mean over the last weeks times the factor of the day.  Factors are fitted over all
    categories together, from one number per date, so that small categories do not follow chance.
    Every category with an earlier sale gets a row for each day.
    """
    history = daily.where(F.col("sale_date") < F.lit(start))
    units = dict(history.groupBy("sale_date").agg(F.sum("units")).collect())
    factors = day_factors(units, start, days)
    length = min(LEVEL_DAYS, (start - min(units)).days) if units else LEVEL_DAYS
    recent = F.when(F.col("sale_date") >= F.lit(start - dt.timedelta(length)), F.col("units"))
    levels = history.groupBy("category").agg((F.coalesce(F.sum(recent), F.lit(0)) / length).alias("level"))
    planned = F.array(*[F.struct(F.lit(day).alias("sale_date"), F.lit(factor).alias("factor")) for day, factor in factors.items()])
    forecast = levels.select("category", "level", F.inline(planned))
    sold = daily.where(F.col("sale_date").between(F.lit(start), F.lit(max(factors))))
    return forecast.join(sold, ["category", "sale_date"], "left").select(
        "category", "sale_date", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("actual_units"))
