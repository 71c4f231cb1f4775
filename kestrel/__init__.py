"""kestrel: batch and streaming data jobs on PySpark.

Rating-matrix analytics, distributed connected components, bulk bcrypt
hashing and verification, key-value change-log merging, operation-history
audits and room over-capacity alerts. Every job is a function from
DataFrames to DataFrames, planned by Catalyst; Python runs inside tasks only
where Spark has no built-in for the work (bcrypt, the pair-agreement matrix
product and keyed stream state).
"""

__version__ = "0.1.0"
