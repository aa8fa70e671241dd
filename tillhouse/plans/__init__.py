"""Declarative jobs: JSON report definitions and resumable pipelines."""
