"""Spark MLlib model training and scoring on the enriched and sampled responses."""
