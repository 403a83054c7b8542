"""End-to-end batch jobs, composed from the steps in :mod:`ledgerstar.plans`.

Every job takes a session and the source folder, and returns what it stored. Without a
``warehouse_dir`` it works in a new folder of the cluster's shared scratch space.
"""
