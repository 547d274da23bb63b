"""Reading, cleaning and reshaping landed tables."""
