"""Structured Streaming jobs that keep today's metrics up to date.

State lives in Spark's state store, bounded by a watermark to the most recent days or hours. Feeds can deliver
rows later than any watermark, so each job also has a batch path that merges late data into its stored output.
"""
