"""Column expressions for JSON parsing, exact arithmetic and business classifications."""
