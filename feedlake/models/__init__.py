"""The warehouse models, from staged deliveries to daily facts, as DataFrame transformations."""
