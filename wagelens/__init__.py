"""Job-market analytics on Spark: salary statistics and models built from stored job postings."""

__version__ = "0.1.0"
