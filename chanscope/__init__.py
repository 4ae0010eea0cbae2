"""chanscope: analytics for messages of public broadcast channels, on Spark.

The library scores every message against the average views of its channel on
the same day, searches and pages the stored messages, merges new fetch runs
into the stored table by key without losing relevance labels (as a batch or
with Structured Streaming), applies annotators' label events, and trains and
evaluates a TF-IDF + logistic-regression relevance model.

Every operator is a function from DataFrame(s) to a DataFrame built from Spark
SQL expressions and MLlib; nothing is collected to the driver.
"""

__version__ = "0.1.0"
