"""rillet: event ingestion, request inference and conversation/ticket processing on Spark.

Every job is a chain of plain ``DataFrame -> DataFrame`` operators built from the
public DataFrame and Structured Streaming APIs, so Catalyst plans, prunes and
pushes down the whole chain.  ``rillet.plans`` holds the runnable jobs that read
a folder of Parquet tables; ``rillet.operators`` holds the reusable steps.
"""

__version__ = "0.1.0"
