"""Column expressions for parsing raw strings, exact monetary arithmetic and derived trip attributes."""
