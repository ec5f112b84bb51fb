"""fleetlife: remaining-useful-life analytics for fleet telemetry on Spark.

Labels run-to-failure histories, splits fleets by unit, trains and compares
linear, logistic and random-forest models with MLlib, evaluates them with
exact regression and ranking metrics, and scores whole tables (in batch or
as streams) into life estimates and maintenance bands.
"""

__version__ = "0.1.0"
