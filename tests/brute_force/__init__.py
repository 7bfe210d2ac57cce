"""Brute-force reference implementations of the queries in plain Python, used to verify the Spark jobs.

A function named after a query takes the input tables, as lists of records, and returns that query's expected rows.
"""
