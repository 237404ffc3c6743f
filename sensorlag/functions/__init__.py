"""Column expressions: text fields, lenient typing, zone-free time, statistics."""
