"""Preparing text corpora and embeddings for model training on Spark.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` binds them to a folder of stored tables. Python code that runs in
tasks is serialised by value, so executors need numpy and pyarrow only.
"""

from clickpulse.functions.workers import ship_by_value

ship_by_value(__name__)
