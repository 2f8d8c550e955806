"""Sources and sinks: logs, text files, keyed JSON, Avro, persisted tables and brokers."""
