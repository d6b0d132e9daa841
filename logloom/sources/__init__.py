"""Readers: log tables and Kafka option sets, text lines, offset ledgers."""
