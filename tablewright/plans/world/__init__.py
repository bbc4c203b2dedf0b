"""Countries, cities and languages: population models and their history."""
