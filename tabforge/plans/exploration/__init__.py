"""Exploratory data analysis jobs."""
