"""logsift: log anomaly analytics on Spark.

The library takes device logs that a collector has already grouped into
message templates, cleans them, flags bursts and rare template transitions,
scores every record with a distributed isolation forest and autoencoder,
explains the findings and writes labels back into a keyed table.  It also
mines templates from raw syslog lines and keeps a template registry current,
in batch and as a Structured Streaming job.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scan and
pipeline the narrow steps in whole-stage code generation.

Subpackages:

* ``functions``  column expressions (time parsing, text rules, coercion)
* ``sources``    readers and writers for hits, entries, CSV and JSON Lines
* ``operators``  the DataFrame operators (cleaning, bursts, sequences,
  features, detectors, verdicts, labels, templates)
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming jobs
"""

import sys

__version__ = "0.1.0"

# Functions that run inside Spark tasks (pandas UDFs, applyInPandas) are
# shipped by value, so executors need pyspark, numpy and pandas but not an
# installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
