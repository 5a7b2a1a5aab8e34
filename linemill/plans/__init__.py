"""Materialization helpers and the size thresholds used to select physical strategies."""
