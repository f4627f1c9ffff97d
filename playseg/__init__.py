"""Behavioural segmentation of play/purchase interaction logs on Spark.

The package rolls a raw interaction log up to per-user behavioural features,
fits a Yeo-Johnson -> standardise -> PCA -> k-means segmentation, names the
clusters as personas by business rules, scores logs and JSON scoring requests
(batch and streaming) with a saved model, and builds persona and franchise
reports.  Everything is a DataFrame-in, DataFrame-out Spark job; the driver
only ever holds model parameters (a few hundred numbers).

Sub-packages:

* ``sources``   - readers and writers: raw log, saved model tables, requests.
* ``functions`` - column expressions (hours coercion, power transform, ...).
* ``operators`` - DataFrame operators: features, quantiles, scoring, fitting,
  reports, franchise analysis.
* ``plans``     - end-to-end jobs that read a folder of tables and return
  (and, where useful, write) a result table.
* ``streaming`` - Structured Streaming jobs with restartable checkpoints.
"""

__version__ = "0.1.0"
