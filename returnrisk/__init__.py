"""Return-risk analytics on Spark.

Cleans shop sales exports, builds labelled and encoded feature tables, trains
and evaluates random-forest return classifiers with Spark MLlib, keeps models
and run records, and scores purchase requests in bulk or as a stream.

Every function takes DataFrames or locations and returns DataFrames, so the
caller owns the session and every path.
"""

__version__ = "0.1.0"
