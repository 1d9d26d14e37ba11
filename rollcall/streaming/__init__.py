"""Structured Streaming implementation of the completion join and its monitors.

The operators take a *log*: a single streaming DataFrame of both feeds, built by ``merge_feeds``.
State is kept in Spark's built-in aggregations, so no row leaves the JVM.

A ``job`` reads its input through ``intake``. ``timetable`` schedules the rows into micro-batches,
``dispatch`` routes them accordingly, and ``inbox`` releases one batch at a time to the queries.
"""
