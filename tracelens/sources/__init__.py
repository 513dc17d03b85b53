"""Readers and writers: broker messages, decoded invocations, model store."""
