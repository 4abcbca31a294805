"""DataFrame transformations and model training. Operators take and return DataFrames, independent of storage paths."""
