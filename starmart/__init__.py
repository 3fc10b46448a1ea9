"""starmart: tire-retail sales and usage analytics on Apache Spark.

The library turns raw retail extracts (catalog, stores, customers, order
headers and lines, tire sensor readings, warranty claims and service visits)
into a star schema, a metrics layer and a set of ready-made analyses, audits,
streaming jobs and models.  Every function takes and returns Spark
``DataFrame`` objects built from Spark's own expressions, so Catalyst plans
the work and it runs unchanged from a laptop to a large cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
