"""Weather extraction from race report pages."""
