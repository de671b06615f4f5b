"""Job entry points.

Every public function in these modules takes a SparkSession, the input data directory and keyword-only
options, and returns a DataFrame. Jobs that write tables put them in ``output_dir``, which defaults to a
new directory under the session's ``spark.checkpoint.dir``.
"""
