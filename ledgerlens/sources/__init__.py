"""Sources and sinks: input tables, broker topics, the scored lake and JDBC serving tables."""
