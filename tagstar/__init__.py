"""tagstar: analytics over a music library seen through its tags, on Apache Spark.

The library loads flat tag records (delimited text, a JDBC table, parquet, or the
ID3 tags of audio files), normalises them into a star of hashed-key dimensions
and a track fact, reports catalogue statistics and tag-quality violations, keeps
the history of rescans, and converts between flat rows and nested per-artist
JSON documents.

Layout:

* ``tagstar.functions``  column expressions (typing, keys, formatting)
* ``tagstar.sources``    readers and writers
* ``tagstar.operators``  DataFrame -> DataFrame operators
* ``tagstar.plans``      jobs over a folder of tables, one per report
* ``tagstar.streaming``  Structured Streaming jobs

Every operator is a plain function over DataFrames; none creates a session,
collects rows to the driver or prints.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers (the ID3 frame reader, name
# normalisation, warnings) are shipped with their code, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
