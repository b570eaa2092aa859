"""A dimensional warehouse for a retailer's sales and rentals, built and maintained with Spark."""
