"""Stratified sampling of responses with paired quotas and run-to-run exclusions."""
