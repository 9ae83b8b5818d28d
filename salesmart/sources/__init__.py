"""Inputs and outputs: stored tables, the CSV drop folder, report sinks and JDBC."""
