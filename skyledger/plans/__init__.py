"""End-to-end jobs for one observing campaign.

Each job takes a SparkSession and the raw data directory, and returns a DataFrame. Jobs that write tables or
run streams create a new warehouse in the cluster's shared directory and read their results back from it.
"""
