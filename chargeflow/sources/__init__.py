"""Sources and sinks: declared tables, JSON topic folders, arrival-ordered replay."""
