"""Structured Streaming jobs.

Each takes a streaming DataFrame and returns a configured writer, so the caller sets the trigger::

    daily_stats(stream_log_lines(spark, inbox), folder).trigger(processingTime="1 minute").start()

All jobs resume from their checkpoint without losing or duplicating rows.
"""
