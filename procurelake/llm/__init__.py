"""Preparing text corpora for language-model training: scanning, deduplicating, filtering,
mixing and sharding, each as a Spark job over tables of documents, pages or vectors."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel to the executors with their job, so the package
# need only be installed where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
