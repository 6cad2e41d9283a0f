"""Churn models on Spark ML: encoding, training, tuning, scoring and interpretation."""
