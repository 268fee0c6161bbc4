"""wattwise: tabular machine learning and hourly load forecasting on Spark.

The library reads raw meter exports and labelled tables, cleans and profiles
them, builds calendar, lag and rolling features, splits rows by class or by
time, fits and tunes classifiers and regressors, and returns predictions and
evaluation metrics as DataFrames.  All row-level work runs as Spark jobs.
"""

__version__ = "0.1.0"
