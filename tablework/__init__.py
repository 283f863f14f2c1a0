"""tablework: Spark DataFrame jobs for movie ratings, people, weather, spending,
book text, a hero co-appearance graph, social-post streams, statistics,
feature engineering and model training.

Every job is a function from DataFrames to a DataFrame, plus a thin
``*_job(spark, base_dir)`` wrapper that reads the stored tables under
``base_dir`` and runs it.
"""

__version__ = "0.1.0"
