"""Reports on the factors that affect race results: grid position, weather, driver age and car."""
