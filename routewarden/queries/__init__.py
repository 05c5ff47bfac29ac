"""Entry points for all checks and jobs, each taking a SparkSession and a Parquet data directory.

The data directory is never modified. Jobs write to a scratch directory that lasts until the
application exits; call `routewarden.jobs` or `routewarden.streaming` to choose output locations.
"""
