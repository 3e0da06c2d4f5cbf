"""flightlake: a Spark-native flight-delay lake.

Raw on-time files and airport weather reports become a validated, deduplicated
Parquet lake (every rejected line keeps its reason); point-in-time history and
weather known at the prediction cutoff become a feature table; MLlib models are
trained on chronological splits, evaluated, saved and used to score flights in
batch or as a Structured Streaming feed.  Every step is a DataFrame plan that
runs on the caller's SparkSession.
"""

__version__ = "0.1.0"
