"""Reports over the trips and zones tables: data quality, trends, routes and geography."""
