"""DataFrame operators that Spark lacks, built from joins, aggregations and windows.

The operators are domain-agnostic and stay distributed under data skew, when a single key or
location accounts for a large share of the rows.
"""
