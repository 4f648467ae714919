"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ...) or of web pages, and :mod:`tillroll.llm.queries` applies each
to the tables of a folder.

Functions of this package that run inside tasks travel with the job, so
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
