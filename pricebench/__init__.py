"""pricebench: price benchmarking of food-delivery platforms on Spark.

Observations (one row per platform x address x product visit) are compared
across platforms, products, cities and zones; a chosen focal platform is
measured against its rivals; threshold rules turn the comparisons into ranked
findings; and report tables are published for downstream presentation.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's built-in expressions, so Catalyst can prune, push down and fuse it.
"""

__version__ = "0.1.0"
