"""Reusable DataFrame operators: indicators, recurrences, as-of lookups, rules, scans."""
