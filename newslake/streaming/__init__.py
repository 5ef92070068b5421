"""Structured Streaming jobs for the daily feed.

Each ``start_*`` function processes the pages that have arrived since its checkpoint and then stops, which
suits a feed that is polled on a schedule. Functions that take ``(spark, data_dir)`` replay one directory of
recorded polls through such a stream and return its output table.
"""
