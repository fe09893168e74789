"""Column expressions for parsing dirty text. All run in the JVM and never raise on bad input."""
