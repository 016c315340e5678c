"""Job entry points. Each job takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that write tables take an ``output_dir``. Rerunning with the same directory resumes from or overwrites
the existing output. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
