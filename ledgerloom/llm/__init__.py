"""Training-text operators: extraction, language, quality, toxicity, licences, duplicates, token files.

Every operator takes a DataFrame with an id and a text column and returns its own
result table keyed by that id; other columns of the input are neither read nor
returned, so their names cannot clash.  ``jobs`` applies the operators to the
tables of an input location.
"""

import os
import sys

from pyspark import cloudpickle

_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if _ROOT not in os.environ.get("PYTHONPATH", "").split(os.pathsep) and not _ROOT.endswith("-packages"):
    # Run from a source folder that Python workers do not know: functions travel with the job.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
