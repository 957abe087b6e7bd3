"""tiffin: food-delivery marketplace analytics on Apache Spark.

Five tables (restaurants, customers, riders, orders, deliveries) and a raw
order feed are loaded, validated, cleaned and analysed with DataFrame
operators built from Spark's own expressions, so Catalyst plans every job and
the work scales with the cluster.
"""

__version__ = "0.1.0"
