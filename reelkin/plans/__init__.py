"""Batch jobs, composed from sources and operators.

Each job takes a SparkSession and a data directory (see `reelkin.sources.tables`) and returns a DataFrame.
Jobs that write data also take an output location, which defaults to the shared scratch directory.
"""
