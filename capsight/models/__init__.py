"""The per-series sequence forecaster and its fleet-wide training and scoring."""
