"""Named jobs and reports.  Each job is a function ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw tables (``<name>.parquet``).
Jobs that write tables put them under the session's checkpoint root
(``spark.checkpoint.dir``), see :mod:`siteflow.session`.
"""
