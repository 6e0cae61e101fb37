"""Spark-native analytics for product reviews and social-media mentions.

The package turns stored review-service answers (JSONP pages), dashboard
widget snapshots (JSON) and saved mention lists (HTML) into typed tables, and
offers DataFrame-to-DataFrame operators to clean, filter, join, rank and
summarise reviews and mentions at cluster scale.

Modules:
    functions  Column expressions (text cleanup, dates, integer reading, HTML text).
    sources    Readers and writers: tables, JSONP and widget decoding, HTML records, CSV.
    operators  Reusable DataFrame operators (current versions, dedupe, ranking, ...).
    plans      One function per report, taking (spark, data_dir).
    streaming  Structured Streaming jobs for arriving mentions and review changes.
"""

__version__ = "0.1.0"
