"""Sources and sinks: the event log (a topic or a folder of topic records) and landing files."""
