"""Jobs that train models on articles: classifiers, lexicons, topic models and effects models."""
