"""Sources and sinks: landed lines to bronze, the paged API source, stored tables."""
