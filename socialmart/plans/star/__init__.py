"""The star schema: its tables, their constraints and the three standard reports."""
