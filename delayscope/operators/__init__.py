"""Reusable DataFrame operators.  Column names are parameters, so they suit any
incident log, not only the bus feed."""
