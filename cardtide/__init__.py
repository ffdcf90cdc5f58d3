"""cardtide: Spark-native analytics for item catalogs and their price histories.

The library turns a landed card catalog, a store of price ticks and fetched price
pages into clean price series, seasonal and time-weighted prices, market sizes
over a rotating set of legal items, per-card features and price models.

Layout:

* ``sources``   - declared schemas, table readers and sinks.
* ``functions`` - column expressions (parsing, rounding, card features).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs that read tables from a folder and return a result.
* ``streaming`` - incremental versions of jobs over arriving ticks and pages.
"""

__version__ = "0.1.0"
