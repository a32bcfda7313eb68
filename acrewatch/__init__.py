"""Crop monitoring and yield analytics on Apache Spark.

The package is layered, and each layer depends only on those above it in this list:

- ``functions``: column expressions, such as vegetation indices and degree days.
- ``sources``: schema definitions, readers and output stores.
- ``operators``: spatial joins, gap filling, ranking and statistics over any DataFrame.
- ``models``: regression, clustering and curve fitting.
- ``plans``: batch jobs, each a function taking a Spark session and an input directory.
- ``streaming``: jobs that incrementally update stored tables as new data arrives.

The optional subpackage ``llm`` prepares text corpora. Nothing else depends on it.
"""

from acrewatch.settings import DEFAULT_STUDY, Study

__all__ = ["DEFAULT_STUDY", "Study"]
