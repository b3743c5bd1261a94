"""evstar: electric-vehicle registration warehouse on Spark.

Loads registration extracts into a staging snapshot, builds a dimensional
warehouse (makes, models, regions, vehicle types and the electric_vehicles
fact) with repeatable surrogate keys and constraint checks, and reports on
it.  All work is expressed with Spark DataFrames and Spark SQL.
"""

__version__ = "0.1.0"
