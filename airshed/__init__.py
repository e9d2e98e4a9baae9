"""airshed: Spark-native modelling of hourly readings from monitoring-station networks.

The library cleans wide station-hour tables, removes stalled-sensor runs, builds
reproducible holdout splits and random, temporal or spatial folds, weights extreme
values, scales features, fits and tunes gradient-boosted regression trees with
MLlib, and reports predictions, accuracy metrics, permutation importance and
calibration diagnostics as DataFrames.

Sub-packages:
  functions  column expressions (number and time parsing, station keys, hashes)
  sources    table readers and writers (Parquet, CSV, result sinks)
  operators  DataFrame -> DataFrame building blocks
  plans      end-to-end jobs over a folder of tables
  streaming  Structured Streaming versions of the staging and cleaning jobs
"""

__version__ = "0.3.0"
