"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

They expect the columns ``doc_id`` (an integer) and ``text``. Any value may be null and ids need not be unique.
When an operator passes its input columns through, an added column overwrites any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
