"""Spark analytics for a place-saving app.

Users save web contents, contents mention places and places carry curated
properties. This package turns the app's normalized extracts into a star
schema (four dimensions and one fact), checks both layers against the app's
schema rules, and computes dashboard metrics, cohort retention, user and
place similarity, a place co-occurrence network and an engagement
classifier. Every job is a DataFrame plan that Spark runs in parallel.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
