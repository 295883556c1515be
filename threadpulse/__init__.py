"""Spark analytics for social network event streams.

Package layers, from lowest to highest:

* ``functions``  column expressions: field parsers, time grids, text metrics
* ``storage``    scratch tables, versioned tables, idempotent append logs and manifests on any Hadoop file system
* ``operators``  ``DataFrame`` to ``DataFrame`` transformations
* ``sources``    typed tables, text files, topics and brokers
* ``jobs``       batch jobs that write tables
* ``streaming``  streaming jobs that produce the same results as their batch equivalents
* ``plans``      predefined queries over a directory of tables, each called as ``query(spark, folder)``
"""

__version__ = "0.1.0"
