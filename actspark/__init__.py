"""actspark: activity recognition from multichannel sensor time series, on Spark.

Every operator takes and returns DataFrames. Raw frame files and delivered sample
rows become ordered series, series become labelled fixed-length windows, windows
become feature vectors, and feature vectors train decision trees and random
forests whose predictions are scored as tables. Nothing is collected to the
driver except parameters, per-class and per-node statistics and chosen splits.
"""

SERIES_KEYS = ["split", "activity", "subject"]
CHANNELS = ["accx", "accy", "accz"]
CHANNEL_NAMES = ["x", "y", "z"]
