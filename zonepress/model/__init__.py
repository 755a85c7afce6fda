"""Capture and publication table definitions, from which all schemas, validation checks and projections are derived."""
