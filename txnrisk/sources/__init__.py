"""Readers and writers: history export, transaction topic, merchant drop zone, layer tables."""
