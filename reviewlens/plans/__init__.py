"""Ready-made queries and jobs. Each takes a session and the folder of the source tables.

A query only returns a DataFrame. A job also publishes its outputs under ``output_dir``, or under
a new subfolder of the cluster's checkpoint folder if none is given.
"""
