"""Column expressions for text cleaning, count-line parsing and formatting, date arithmetic and Fernet tokens."""
