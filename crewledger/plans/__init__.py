"""Jobs and reports, organized by domain.

In each package, ``queries`` contains the entry points, which take a Spark session and the input
table directory. Entry points that write output also accept an ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``. The other modules implement the DataFrame
transformations, and ``sql`` contains the equivalent plain SQL.
"""
