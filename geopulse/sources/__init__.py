"""Sources and sinks: the warehouse layout, topics, the operational table, exports."""
