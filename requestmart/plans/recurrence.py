"""Whether solved problems come back: the same complaint at the same address soon after a closure.

A closure looks for another request in the days that follow it. Pairing the two
would list every pair of a busy address, so it is enough to know the least and
the greatest key among the requests of a stretch of time: if either isn't the
closure's own, another request is there. The stretch is cut at midnight into
the rest of the closing day, whole days, and the beginning of the last day.
Whole days need one row per address and day; the two ends are answered within
one day of one address, so that a busy address is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestmart.functions.parsing import parse_wallclock
from requestmart.functions.timecalc import micros_of_day

PLACE = ["problem", "address"]


def _plain(text: str) -> Column:
    return F.lower(F.btrim(F.col(text), F.lit(" ")))


def recurring_complaints_by_agency(source: DataFrame, days: int = 30) -> DataFrame:
    """Per agency, its closed requests and how many of them recurred within ``days`` times 24 hours.

    A closed request has a key, a complaint type, an address and a closure that
    isn't before its creation. It recurred if a request with another key was
    created for the same type and address after the closure. Letter case and
    surrounding spaces don't matter there. Repeated records count once.
    """
    records = source.select(
        "unique_key", "agency", _plain("complaint_type").alias("problem"), _plain("incident_address").alias("address"),
        parse_wallclock(F.col("created_date")).alias("created"), parse_wallclock(F.col("closed_date")).alias("closed"),
    ).where("unique_key is not null and created is not null and problem != '' and address != ''")

    def event(time: str, days_before: int = 0, **keys: str) -> Column:
        """A record's place in time, with its key as that of a closure (own) or of a request around it."""
        return F.struct(F.date_sub(F.to_date(time), days_before).alias("day"), micros_of_day(F.col(time)).alias("at"),
                        *((F.col(keys[c]) if c in keys else F.lit(None).cast("string")).alias(c) for c in ("agency", "own", "later", "earlier")))

    # Creations stand in their own day, and once more in the day whose closures reach into theirs.
    key = "unique_key"
    events = records.select(*PLACE, F.inline(F.array_compact(F.array(
        event("created", later=key), event("created", days, earlier=key),
        F.when(F.col("closed") >= F.col("created"), event("closed", own=key, agency="agency"))))))

    whole = Window.partitionBy(*PLACE).orderBy(F.unix_date("day")).rangeBetween(1, days - 1)
    between = events.where("own is not null or later is not null").groupBy(*PLACE, "day").agg(
        F.min("later").alias("low"), F.max("later").alias("high")).select(
        *PLACE, "day", *(how(c).over(whole).alias(f"{c}_between") for how, c in ((F.min, "low"), (F.max, "high"))))

    one_day = Window.partitionBy(*PLACE, "day")
    after = one_day.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    up_to = one_day.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    ends = events.select("*", F.min("later").over(after).alias("low_after"), F.max("later").over(after).alias("high_after"),
                       F.min("earlier").over(up_to).alias("low_up_to"), F.max("earlier").over(up_to).alias("high_up_to"))

    found = ends.where("own is not null").join(between, [*PLACE, "day"])
    others = [F.coalesce(F.col(f"{c}_{part}") != F.col("own"), F.lit(False)) for c in ("low", "high") for part in ("after", "between", "up_to")]
    per_request = found.groupBy("agency", "own").agg(F.max(reduce(Column.__or__, others)).alias("recurred"))
    closed, recurred = F.count("*"), F.count_if("recurred")
    return per_request.groupBy("agency").agg(
        closed.alias("closed_requests"), recurred.alias("recurred"), F.round(recurred / closed, 6).alias("recurred_share"))
