"""Table schemas, input readers, the table store and scratch storage."""
