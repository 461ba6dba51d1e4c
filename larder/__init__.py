"""larder: a food retailer's raw data layer on PySpark.

Land batch snapshots and archive message streams, load both into append-only
raw tables, decode and merge them into staged tables, and check, profile and
report on every layer. See ``larder.plans`` for ready-made jobs.
"""
