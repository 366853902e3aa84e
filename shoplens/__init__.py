"""Retail invoice-line analytics on Spark.

Turns a table of shop invoice lines into customer and sales insight:
data-quality profiles and audited cleaning, RFM scoring and segments,
k-means clustering with model selection, order sequences, cohort
retention, revenue summaries, and the loading of nightly delivery files
in batch or as a stream.

Every analysis is a ``DataFrame -> DataFrame`` function in
``shoplens.operators``; ``shoplens.plans.jobs`` wires them to tables on
disk, and ``shoplens.plans.batch`` runs the whole batch job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code sent to executors (the k-means and silhouette tasks) is
# serialised by value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
