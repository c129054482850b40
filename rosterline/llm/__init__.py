"""Preparing text collections for language-model training: cleaning,
deduplication, scoring, mixing, sharding and chat rendering on Spark."""
