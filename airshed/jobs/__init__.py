"""Batch jobs: each reads a source folder and publishes tables to a target folder."""
