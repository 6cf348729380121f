"""Data-quality operators: profiles, rules, key and reference checks, surrogate keys."""
