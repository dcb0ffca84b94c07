"""Data quality checks that show where published figures understate or overstate revenue."""
