"""Recurring-revenue and account-health analytics on Apache Spark."""
