"""Data sources and sinks: landing directories, warehouse tables, exports and the catalog."""
