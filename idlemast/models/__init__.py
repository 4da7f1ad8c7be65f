"""Predictive models. Features are built with DataFrame operations, and regressions are fitted with Spark ML."""
