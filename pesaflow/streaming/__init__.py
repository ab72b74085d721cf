"""Structured Streaming jobs over landed tables: staged-payment ingest, per-minute volumes,
velocity alerts, first fraud alerts and payment-prompt status."""
