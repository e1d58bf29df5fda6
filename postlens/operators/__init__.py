"""Lazy DataFrame operators over posts.

Every operator takes DataFrames and returns a DataFrame; none triggers a Spark job.
"""
