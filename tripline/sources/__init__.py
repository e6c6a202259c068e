"""Data sources and sinks: files, tables, Kafka, databases and the console."""
