"""Card-payment risk monitoring on Apache Spark.

Raw messages land in Bronze, invalid ones are dead-lettered, valid ones are scored and aggregated
into Silver, and Gold holds daily summaries. Batch and streaming jobs share the same operators.
"""

__version__ = "0.1.0"
