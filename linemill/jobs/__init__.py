"""Batch jobs, with one module per data domain.

Functions that take DataFrames are transformations and write no job output. Functions decorated with
`@job` are entry points: they take a session and paths, write their output and return a `JobResult`.
"""
