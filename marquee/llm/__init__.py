"""Training-data preparation on Spark: filters, deduplication, scoring, mixing, sharding.

Every operator takes a DataFrame and column names, and returns a DataFrame.
``jobs`` applies them to the stored tables of a data folder.
"""
