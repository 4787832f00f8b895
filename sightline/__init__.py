"""sightline: cleaning and reporting jobs for camera detections on Spark.

The library reads a location master and a detection fact table, flags and
removes duplicates, joins the clean detections to location names into a
reusable operational store (the ODS) and builds counted, ranked reports on
top of it.  Every operator is a DataFrame-in, DataFrame-out function built
from Spark's own expressions, so Catalyst plans the whole job.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (text normalization,
# heavy-hitter summaries, stream state) are shipped with the task, so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
