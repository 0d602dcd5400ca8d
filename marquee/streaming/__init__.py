"""Structured Streaming jobs over the rating topic. Every query takes a checkpoint location,
so a stopped job restarts after its last committed batch."""
