"""Column expressions shared by the queries: exact means, rates and durations."""
