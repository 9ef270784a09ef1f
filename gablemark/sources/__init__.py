"""Utilities for reading tables, committing outputs and locating the shared working directory."""
