"""Batch and streaming sentiment analytics for product reviews on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, ``streaming`` restartable streaming jobs and ``plans`` end-to-end jobs over a folder of tables.
"""

__version__ = "0.1.0"
