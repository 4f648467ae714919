"""DataFrame to DataFrame steps of the day-type, decline and forecast analyses."""
