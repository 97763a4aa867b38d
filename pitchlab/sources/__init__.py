"""Sources and sinks: landed files in, curated tables out."""
