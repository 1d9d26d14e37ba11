"""Sources and sinks: feed files, output directories and shared scratch storage."""
