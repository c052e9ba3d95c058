"""Operators that prepare text for training language models.

They work on a table of documents (``doc_id, text, lang, source``) or of chat
turns. ``doc_id`` names a document: rows that share one count as the same
document. Functions that run in Python workers travel with the job, so the
executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
