"""Column expressions for parsing, number arrays, bitmasks, timestamps and titles."""
