"""End-to-end jobs over a folder of stored tables.

Every public function here takes ``(spark, tables)`` -- a session and the
folder holding ``<name>.parquet`` tables -- plus keyword parameters with the
service's defaults, and returns a DataFrame.
"""
