"""Sources and sinks: project tables, annotation files and written outputs."""
