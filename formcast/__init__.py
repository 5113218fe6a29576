"""Probabilistic points forecasts from basketball box scores, on Spark.

``functions``  column expressions: parsing, probabilities, losses
``operators``  DataFrame transformations: features, form, rankings, audits
``sources``    landing folders, warehouse tables, CSV exports, relational databases
``model``      the mean-variance network, distributed training and model persistence
``plans``      batch jobs that read from and write to storage
``streaming``  streaming jobs that update the same tables as new files arrive
``queries``    entry points for running every job and report on a directory of Parquet tables
"""

__version__ = "0.1.0"
