"""Sources and sinks: staged tables, landed report archives, XML reports and the report service."""
