"""Transforms that clean raw exports and spreadsheets into staging tables.

Each module provides its rules as DataFrame functions, a `stage_*` job that reads an input path and
writes to a staging directory, and a `transform_*` query that does a trial run of the job and
returns the staged output.
"""
