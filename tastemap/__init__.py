"""Audience segmentation from movie ratings, on Apache Spark.

``tastemap.plans`` and ``tastemap.streaming`` contain the built-in jobs. Each takes a Spark session
and a data directory, and is composed from the DataFrame operators in ``tastemap.operators``.
"""

__version__ = "0.1.0"
