"""Named jobs. Each takes ``(spark, source_dir)`` -- the folder holding the
platform's tables -- plus keyword parameters, and returns a DataFrame.
Where a result can be stated in SQL, the SQL sits beside the job as a constant
named ``<JOB>_SQL``; it reads the tables as views under their own names.
"""
