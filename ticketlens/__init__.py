"""Parking-fine analytics on Spark.

Loads fine records, labels each fine Paid / Dismissed / Unpaid, cleans and samples
them, reports payment rates, rankings, trends and unpaid revenue, and trains and
compares classifiers that predict a fine's outcome. Every operator is a plain
``DataFrame -> DataFrame`` function (or a ``pyspark.ml`` estimator) so that jobs
chain with ``df.transform`` and Catalyst plans the whole pipeline.
"""

__all__ = ["schema"]
