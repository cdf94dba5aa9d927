"""Pure DataFrame transformations. None of them reads the system clock or writes to a table."""
