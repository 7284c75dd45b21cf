"""Text classification over tables and message streams, on Spark.

Labelled sentences are packed into mini-batches, published to topics, consumed, tokenized, used to train a
classifier and scored. Importing the package does not start a Spark session; functions take a session or a DataFrame.
"""

__version__ = "0.1.0"
