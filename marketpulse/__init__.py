"""Marketplace engagement analytics on Spark."""
