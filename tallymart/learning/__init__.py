"""Predictive models and scores, each trained on Spark."""
