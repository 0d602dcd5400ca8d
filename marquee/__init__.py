"""marquee: ratings analytics and recommendations on Apache Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``functions``  column expressions (dates, genre flags, split buckets, event codecs, text tokens)
* ``sources``    readers and writers (delimited files, JSON, stored collections, the rating topic)
* ``operators``  catalog, users, ratings, reports, search, scoring, factor models, events
* ``streaming``  Structured Streaming jobs over the rating topic
* ``plans``      end-to-end jobs that read a folder of tables and return a result DataFrame

Nothing runs on import.
"""

__version__ = "0.1.0"
