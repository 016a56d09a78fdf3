"""lectern: course-engagement, subtitle-text and serving-log analytics on Spark.

Every job is a DataFrame plan: readers in ``lectern.sources``, column
expressions in ``lectern.functions``, composable ``DataFrame -> DataFrame``
operators in ``lectern.operators``, end-to-end jobs over a folder of tables in
``lectern.plans`` and Structured Streaming jobs in ``lectern.streaming``.
"""

__version__ = "0.1.0"
