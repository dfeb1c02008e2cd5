"""Fraud classifiers. Each one is fitted on a training set and returned as a Spark ML pipeline that adds a score."""
