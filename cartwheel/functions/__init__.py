"""Column expressions for timestamps, business definitions, status rules and deadlines."""
