"""townpulse: labour-market survey analytics on Spark."""
