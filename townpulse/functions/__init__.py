"""Column-level building blocks: text parsing, dates, rates and identifier protection."""
