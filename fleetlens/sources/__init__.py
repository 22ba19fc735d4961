"""Readers and writers: topic tables, Kafka, the dimension, metric tables."""
