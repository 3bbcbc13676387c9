"""Models of scores, absence and school resources, fitted with Spark ML."""
