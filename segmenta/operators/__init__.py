"""Table operators: points, features, canopies, k-means and stored models."""
