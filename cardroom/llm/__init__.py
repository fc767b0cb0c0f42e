"""Preparing text corpora for training language models.

The functions of this package that run on executors are sent along with each job, so the
package itself need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
