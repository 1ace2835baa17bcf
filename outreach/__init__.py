"""Spark jobs for debt-collection outreach: intake, campaign lists and contact feedback."""

__version__ = "0.1.0"
