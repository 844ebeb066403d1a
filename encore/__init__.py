"""encore: session analytics and per-listener forecasting on music play logs, on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function; nothing is collected
to the driver. Jobs in :mod:`encore.plans` compose them and take the folder that
holds the input tables as an argument.
"""

__version__ = "0.1.0"
