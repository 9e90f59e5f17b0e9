"""Operators that prepare text corpora for language-model training.

Python functions of this package are sent to the workers by value, so the
package only has to be installed where the job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
