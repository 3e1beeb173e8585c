"""Flight analyses bound to the ``itineraries`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import flights as ops
from sluice.sources.tables import read_table


def _itineraries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "itineraries")


def solo_booking_fraction(spark: SparkSession, root: str) -> DataFrame:
    return ops.solo_booking_fraction(_itineraries(spark, root))


def airport_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return ops.airport_imbalance(_itineraries(spark, root), min_gap=9)


def route_passengers(spark: SparkSession, root: str) -> DataFrame:
    return ops.route_passengers(_itineraries(spark, root))


def state_traffic(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_traffic(_itineraries(spark, root))


def airport_quarter_traffic(spark: SparkSession, root: str) -> DataFrame:
    return ops.airport_quarter_traffic(_itineraries(spark, root))


def top_routes_per_origin(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_routes_per_origin(_itineraries(spark, root), k=5)


def approx_distinct_itineraries_per_origin(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_itineraries(_itineraries(spark, root))


def round_trip_routes(spark: SparkSession, root: str) -> DataFrame:
    return ops.round_trip_routes(_itineraries(spark, root))


ROUND_TRIP_ROUTES_SQL = """
WITH legs AS (SELECT DISTINCT itin_id, origin, dest FROM itineraries)
SELECT a.origin AS airport_a, a.dest AS airport_b, CAST(count(DISTINCT a.itin_id) AS BIGINT) AS n_round_trips
FROM legs a JOIN legs b ON a.itin_id = b.itin_id AND a.origin = b.dest AND a.dest = b.origin
WHERE a.origin < a.dest GROUP BY 1, 2
"""

SOLO_BOOKING_FRACTION_SQL = """
SELECT origin, CAST(count_if(passengers = 1.0) AS DOUBLE) / count(*) AS solo_fraction
FROM itineraries WHERE passengers IS NOT NULL GROUP BY origin
"""

# Per airport, passengers out and in; one row per side of each itinerary row.
AIRPORT_TOTALS_SQL = """
WITH sides AS (
  SELECT origin AS airport, passengers AS o, 0.0 AS i FROM itineraries WHERE passengers IS NOT NULL
  UNION ALL
  SELECT dest AS airport, 0.0 AS o, passengers AS i FROM itineraries WHERE passengers IS NOT NULL
)
SELECT airport, CAST(sum(o) AS DOUBLE) AS total_out, CAST(sum(i) AS DOUBLE) AS total_in
FROM sides GROUP BY airport
"""

AIRPORT_IMBALANCE_SQL = f"""
SELECT * FROM ({AIRPORT_TOTALS_SQL}) WHERE abs(total_out - total_in) >= 9
"""

ROUTE_PASSENGERS_SQL = """
SELECT origin, dest, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(passengers), 0.0) AS DOUBLE) AS passengers
FROM itineraries GROUP BY origin, dest
"""

STATE_TRAFFIC_SQL = """
WITH sides AS (
  SELECT origin_state AS state, passengers AS o, 0.0 AS i FROM itineraries WHERE passengers IS NOT NULL
  UNION ALL
  SELECT dest_state AS state, 0.0 AS o, passengers AS i FROM itineraries WHERE passengers IS NOT NULL
)
SELECT state, CAST(sum(o) AS DOUBLE) AS total_out, CAST(sum(i) AS DOUBLE) AS total_in
FROM sides GROUP BY state
"""

AIRPORT_QUARTER_TRAFFIC_SQL = """
SELECT origin, year, quarter, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(passengers), 0.0) AS DOUBLE) AS passengers,
       CAST(sum(CASE WHEN passengers = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS solo_rows
FROM itineraries WHERE year IS NOT NULL AND quarter IS NOT NULL
GROUP BY origin, year, quarter
"""

TOP_ROUTES_PER_ORIGIN_SQL = """
WITH routes AS (
  SELECT origin, dest, sum(passengers) AS passengers
  FROM itineraries WHERE passengers IS NOT NULL GROUP BY origin, dest
), ranked AS (
  SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY passengers DESC, dest ASC) AS INTEGER) AS rank,
         dest, passengers FROM routes
)
SELECT origin, rank, dest, CAST(passengers AS DOUBLE) AS passengers FROM ranked WHERE rank <= 5
"""
