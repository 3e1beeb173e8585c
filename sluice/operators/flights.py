"""Flight itineraries: passenger traffic per airport, route and state.

Each itinerary row is one market of a booked itinerary: an origin and a
destination airport (codes compared exactly, case and spaces included), their
states and a passenger count.  One hub airport may be the origin of a large
share of rows; every measure here is a decomposable aggregate, so Spark
combines partial results on each task before the shuffle and the hub costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.sketches import distinct_count


def _counted(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("passengers").isNotNull())


def solo_booking_fraction(flights: DataFrame) -> DataFrame:
    """Per origin: share of rows carrying exactly one passenger (the
    denominator is rows, not passengers or itineraries)."""
    return (_counted(flights).groupBy("origin")
            .agg((F.count_if(F.col("passengers") == 1.0) / F.count(F.lit(1)))
                 .cast("double").alias("solo_fraction")))


def _two_sided_totals(flights: DataFrame, out_col: str, in_col: str, key: str) -> DataFrame:
    """Unpivot each row into (out_col, passengers, 0) and (in_col, 0,
    passengers) in one scan, then total per key."""
    p = F.col("passengers")
    sides = F.array(
        F.struct(F.col(out_col).alias(key), p.alias("o"), F.lit(0.0).alias("i")),
        F.struct(F.col(in_col).alias(key), F.lit(0.0).alias("o"), p.alias("i")))
    return (_counted(flights).select(F.inline(sides))
            .groupBy(key).agg(F.sum("o").alias("total_out"), F.sum("i").alias("total_in")))


def airport_totals(flights: DataFrame) -> DataFrame:
    """Departing and arriving passengers per airport; a missing side is 0.0."""
    return _two_sided_totals(flights, "origin", "dest", "airport")


def airport_imbalance(flights: DataFrame, min_gap: float = 9) -> DataFrame:
    """Airports whose departing and arriving totals differ by >= ``min_gap``."""
    return airport_totals(flights).where(
        F.abs(F.col("total_out") - F.col("total_in")) >= min_gap)


def state_traffic(flights: DataFrame) -> DataFrame:
    """Departing and arriving passengers per state."""
    return _two_sided_totals(flights, "origin_state", "dest_state", "state")


def route_passengers(flights: DataFrame) -> DataFrame:
    """Rows and passengers per ordered (origin, dest) route."""
    return (flights.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("passengers"), F.lit(0.0)).alias("passengers")))


def airport_quarter_traffic(flights: DataFrame) -> DataFrame:
    """Departing rows, passengers and one-passenger rows per origin and quarter."""
    return (flights.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
            .groupBy("origin", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("passengers"), F.lit(0.0)).alias("passengers"),
                 F.count_if(F.col("passengers") == 1.0).alias("solo_rows")))


def top_routes_per_origin(flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` destinations with most passengers from each origin (ties by
    destination code).  The window runs over route totals, one row per
    (origin, dest), never over raw rows."""
    routes = (_counted(flights).groupBy("origin", "dest")
              .agg(F.sum("passengers").alias("passengers")))
    w = Window.partitionBy("origin").orderBy(F.col("passengers").desc(), F.col("dest").asc())
    return (routes.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("origin", F.col("rank").cast("int"), "dest", "passengers"))


def approx_distinct_itineraries(flights: DataFrame) -> DataFrame:
    """Distinct itineraries per origin, from mergeable sketches of fixed size."""
    return distinct_count(flights, ["origin"], "itin_id", "n_itin_est")


def round_trip_routes(flights: DataFrame) -> DataFrame:
    """Per unordered airport pair (``airport_a < airport_b``): itineraries
    holding a row each way between the two.  Rows are reduced to distinct
    (itinerary, origin, dest) first, so the self-join on the itinerary only
    pairs the few legs of one itinerary."""
    legs = flights.select("itin_id", "origin", "dest").distinct()
    back = legs.select("itin_id", F.col("origin").alias("dest"), F.col("dest").alias("origin"))
    both = legs.where(F.col("origin") < F.col("dest")).join(back, ["itin_id", "origin", "dest"], "left_semi")
    return (both.groupBy(F.col("origin").alias("airport_a"), F.col("dest").alias("airport_b"))
            .agg(F.count_distinct("itin_id").alias("n_round_trips")))
