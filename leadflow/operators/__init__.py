"""Reusable DataFrame operators: inference, tool execution, and skew-tolerant joins and scans."""
