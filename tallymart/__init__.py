"""Order, payment and claim marts on PySpark.

Modules pair lazy DataFrame transformations with jobs that take ``(spark, source_dir)``.
Jobs that write output also take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""

__version__ = "0.1.0"
