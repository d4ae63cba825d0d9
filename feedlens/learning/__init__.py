"""ML on stored records: source classification, volume forecasting, topics and related words."""
