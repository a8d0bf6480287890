"""Sources and sinks: the web API, the raw zone, stored tables and external databases."""
