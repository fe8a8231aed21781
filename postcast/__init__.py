"""Engagement forecasting for microblog posts, built on Spark DataFrames.

The package loads labelled and unlabelled post tables, derives calendar, text
and per-author history features, predicts forward, comment and like counts
with history baselines (and an optional text regression), scores candidates
on a time holdout with an engagement-weighted hit rate, and exports the best
candidate's predictions with a run report.

Sub-packages:

* ``functions`` - Column-level building blocks (cleaning, calendar, text,
  rounding, the precision metric).
* ``sources``   - Table readers, the delivery TSV record scanner and writers.
* ``operators`` - DataFrame-to-DataFrame operators (folds, profiles,
  baselines, scoring, features, submissions, audits, text model).
* ``plans``     - End-to-end jobs composed from the operators (forecast,
  parameter grids, profile refresh).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["columns", "session"]
