"""Structured Streaming jobs. Each takes input, output and checkpoint locations,
starts a query and returns it; ``read_*`` functions read the resulting tables.

Inputs are folders of Parquet files carrying a topic's envelope (the offline
form of a Kafka topic); progress lives in the checkpoint, and every sink is
idempotent per micro-batch, so a stop and restart at any point neither loses
nor repeats output.
"""
