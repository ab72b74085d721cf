"""Reusable column expressions: every helper returns a Column and stays JVM-side."""
