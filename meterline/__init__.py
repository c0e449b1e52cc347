"""meterline: Spark jobs for taxi-trip reports, trip-duration models and news-view monitors.

The package is organised by role:

* ``sources``   – readers and writers (trip CSV, topic messages, stored reports, stream sinks)
* ``functions`` – Column expressions (quadrants, haversine distance, calendar parts, event decoding)
* ``operators`` – DataFrame -> DataFrame transformations (enrichment, cleaning, reports, profiles)
* ``streaming`` – monitors that run unchanged on batch or streaming event DataFrames
* ``ml``        – feature pipeline, reproducible split, models and one-pass metrics
* ``plans``     – end-to-end jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"
