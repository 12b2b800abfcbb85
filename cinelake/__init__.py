"""Spark pipelines that load raw movie metadata and review pages into a validated warehouse."""

__version__ = "0.1.0"
