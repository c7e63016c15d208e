"""Claim severity modelling and portfolio risk on Spark.

``functions``  column expressions
``operators``  reusable DataFrame transformations
``models``     training, persistence and scoring of severity models
``ml``         the same models as ``pyspark.ml`` pipeline stages
``kernels``    NumPy and Arrow helpers that run on executors
``sources``    readers and writers
``streaming``  Structured Streaming jobs
``plans``      end-to-end jobs over a directory of tables
``llm``        text corpus preparation for language models; no other subpackage depends on it
"""

__version__ = "0.1.0"
