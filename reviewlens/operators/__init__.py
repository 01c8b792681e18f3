"""DataFrame transformations used to compose the plans and streaming pipelines."""
