"""trawl: turn captured web pages and API responses into clean, keyed tables on Spark.

The capture log (URL, status, time, body) is the input; jobs in
``trawl.plans`` extract records, normalise values, follow links and
pagination as joins, and keep keyed stores current in batch or streaming.
"""
