"""sluice: batch and streaming analyses of text, cities, flights, retail orders,
graphs and numeric series, written as Spark DataFrame jobs.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans it (predicate pushdown, column pruning, partial
aggregation) and it scales with the cluster.  ``sluice.plans`` binds those
functions to the Parquet tables of a data folder; ``sluice.jobs`` runs a plan
and writes its output in the formats the analyses publish.
"""

__version__ = "0.1.0"
