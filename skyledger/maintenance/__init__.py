"""Table maintenance, and health reports for the telemetry source database."""
