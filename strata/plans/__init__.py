"""Composite jobs: the pipeline's runs, built from operators and sources."""
