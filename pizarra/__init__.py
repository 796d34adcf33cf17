"""pizarra: dataset exploration on Spark.

Load CSV and nested JSON uploads with type inference, normalise nested records
into relational tables, filter on attributes at any depth, and compute the
data behind charts, word graphs and classroom reports, all as Spark
DataFrame jobs.
"""

__version__ = "0.1.0"
