"""Statistical and ML models. Spark builds the features and fits the models; only parameters are collected."""
