"""Tweet processing: languages, entity sentiment, trends and model training."""
