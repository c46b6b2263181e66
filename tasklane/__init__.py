"""tasklane: whole-table data jobs for a campus task marketplace, on PySpark.

The marketplace keeps six entity tables (colleges, users, tasks, task
requests, payment details, device tokens) and receives raw input such as a
request log, workflow commands, JSON request bodies, task forms, uploads and
payment callbacks.  Every job here is a function from DataFrames to
DataFrames, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["schemas", "session", "tables"]
