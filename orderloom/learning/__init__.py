"""Small statistical models: trained by Spark aggregations, scored as column expressions."""
