"""fuelspark: retail fuel-price analytics on Spark.

Captured listing pages become clean station prices with loyalty discounts, coordinates and
snapshot identity; archived snapshots become a partitioned history with daily retention,
a latest view and reports. Every step is a DataFrame function that handles any number of
regions and snapshots in one job.
"""
