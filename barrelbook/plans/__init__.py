"""Restartable batch jobs that land, transform, merge and publish data."""
