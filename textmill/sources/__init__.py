"""Sources and sinks: exported tables, media files and stored tables."""
