"""Scalable query plan utilities: size checks, skew-resistant joins, global ordering and checkpointing."""
