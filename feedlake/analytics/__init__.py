"""Reports on scored articles: sources, calendar, trends, headlines, keywords and estimates."""
