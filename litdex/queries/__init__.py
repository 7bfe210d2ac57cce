"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a full job write its output to the session's scratch directory and read the result
back from there. To persist the output, call the job in ``litdex.plans`` or ``litdex.streaming`` directly.
"""
