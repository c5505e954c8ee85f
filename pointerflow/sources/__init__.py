"""Sources and sinks: position and gesture topics, stored tables, templates and labels."""
