"""Operators: functions from DataFrames to DataFrames, shared by batch and streaming jobs."""
