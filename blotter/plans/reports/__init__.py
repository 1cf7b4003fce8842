"""Standard reports: busiest months, street crime by day part, and distances by division."""
