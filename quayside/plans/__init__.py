"""Entry points for running each job on a snapshot: ``plan(spark, snapshot_dir)`` returns the job's result.

Plans never modify the snapshot. A plan that needs to write uses its own sandbox warehouse,
so any job can be dry-run on real data before it runs against the production warehouse.
"""
