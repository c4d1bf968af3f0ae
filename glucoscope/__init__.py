"""glucoscope: Spark DataFrame operators for glucose sensor and insulin pump data.

The package turns raw continuous glucose monitor (CGM) readings and insulin pump
logs, as device exports deliver them, into clean tables, time-in-range reports,
meal-response features and cluster scores, for many subjects at once.

Layout:

* ``sources``   -- declared table schemas, CSV readers and writers, table sinks.
* ``functions`` -- column expressions: device time parsing, glucose bands,
  label normalisation.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- end-to-end jobs that read a folder of tables and return a
  result ``DataFrame``.
* ``streaming`` -- incremental jobs over arriving device exports.
"""

__version__ = "0.1.0"
