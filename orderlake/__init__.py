"""orderlake: governed commerce analytics on Spark.

Raw order-API documents, database changelogs and behaviour-event streams are
turned into content-addressed business versions, current-state tables and
marts; metric, comparison, anomaly, operations and retrieval jobs run on top.
Every job is a function from DataFrames (or a table folder) to a DataFrame.
"""

__version__ = "0.1.0"
