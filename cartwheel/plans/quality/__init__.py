"""Data quality audits of the courier's tables and the relationships between their rows."""
