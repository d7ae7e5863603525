"""eventlens: event-time analytics over an online shop's raw logs, on Spark.

Operators are functions from DataFrames to DataFrames (``eventlens.operators``);
named analyses with their default parameters live in ``eventlens.plans`` and
their streaming forms in ``eventlens.streaming``.
"""

__version__ = "0.1.0"
