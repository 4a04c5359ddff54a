"""Whole jobs: compositions of operators that read the shop's tables and write results.

Every job function here takes a SparkSession and the folder holding the
tables, so it can be scheduled as is.
"""
