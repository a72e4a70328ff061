"""Spark jobs that build, refresh, validate and report on a staffing pay-and-bill silver layer."""
