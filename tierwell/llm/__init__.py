"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with a bigint ``doc_id`` and a string ``text``. Neither has to
be unique or non-null: each operator documents how it handles nulls and duplicate rows.
"""

import sys

from pyspark import cloudpickle

from tierwell import errors

# Pickle these modules by value so executors need only numpy, pandas, Arrow and tokenizers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
