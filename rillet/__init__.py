"""rillet: batch and streaming data jobs built on Spark DataFrames.

Six jobs share one set of operators: rental analyses, sensor statistics and
alerts, message cleaning with dead-letter routing, station weather averages,
click counting with a latest-value table, and validated sales revenue
reports.  Operators are functions from DataFrame to DataFrame built from
Spark SQL expressions, so the same logic serves bounded tables and streams.
"""

__version__ = "0.1.0"
