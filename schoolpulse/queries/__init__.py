"""Predefined reports: each takes a session and a folder of source tables and returns a DataFrame.

Reports bind the operators and jobs to the source tables and default dates. Those that persist data
write to ``into``, where supported, or to a new scratch folder under ``spark.checkpoint.dir``, whose
name is logged.

Most modules have a companion ``*_sql`` module with a DuckDB SQL reference implementation, written
for clarity rather than scale. The tests compare the results of the two.
"""
