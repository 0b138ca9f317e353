"""Column expressions for file names, dates, delimited cells and hourly energy."""
