"""Bid-log behavioural analytics and bot detection on Spark DataFrames.

Subpackages: ``sources`` (readers, ingest, workspace writes), ``functions``
(column expressions), ``operators`` (DataFrame-in, DataFrame-out steps),
``models`` (distributed model fitting and bundles), ``plans`` (one job per
report or dataset) and ``streaming`` (jobs over arriving bid files).
"""
