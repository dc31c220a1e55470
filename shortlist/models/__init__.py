"""Multiclass tree ensembles.

A trainer takes *examples*: a DataFrame with a unique `line_no`, the label `hotel_cluster` and the
vector `features`. A model's `transform` adds `probs`, one probability per cluster, to any DataFrame
with `features`. Rows stay on the executors; only sums and tree parameters are collected.
"""
