"""Streaming jobs. Each monitors an input table's directory and incrementally updates an output table.

A job processes all available files, then returns its table. When rerun on the same store, it resumes from
its checkpoint. Given a `poll_interval`, such as "1 minute", it keeps running instead.
"""
