"""Jobs that build item profiles, timelines and study extracts from the raw bedside records."""
