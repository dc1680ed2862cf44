"""Predictive models and pattern mining on the call tables."""
