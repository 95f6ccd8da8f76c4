"""Segmenta: canopy-assisted k-means segmentation of large vector tables on Spark.

The package reads tab-separated export lines and typed attribute tables, prepares
feature vectors, builds overlapping canopies with a loose and a tight radius, trains
k-means that consults those canopies, and scores data with stored models. Every job
is a Spark DataFrame plan; NumPy runs only inside tasks, on batches Spark hands it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
