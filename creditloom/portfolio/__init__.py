"""Portfolio reports: volumes, exposures, losses, cash flows and approximate statistics."""
