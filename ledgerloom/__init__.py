"""ledgerloom: a Spark warehouse for dirty customer-transaction feeds.

Raw transaction rows (CSV batch files or a landing table) are upserted by
key, cleaned (missing markers, mixed date formats, amounts written as
English words), keyed with stable hashed surrogate keys, modelled as a star
schema (silver table, fact and dimensions, calendar) and published as
revenue marts.  Every layer is gated by null, uniqueness and referential
checks.  All of it is expressed as DataFrame operations so that Catalyst
plans it and the cluster scales it.
"""

__version__ = "0.1.0"
