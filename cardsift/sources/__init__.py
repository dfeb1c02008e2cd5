"""Readers and writers: input tables, CSV deliveries, the model table and incrementally maintained tables."""
