"""DataFrame transformations that write only to scratch space, if at all.

The operators rely on two size bounds. After deduplication, a ticker has at most one row per day,
so a window partitioned by ticker is bounded by the calendar rather than by data volume. Any
DataFrame with one row per session, month or quarter is small enough for a single task or a
broadcast. Unbounded groups are handled with the ``skew`` module.
"""
