"""Profile string-typed source columns and track schema drift in delivered files."""
