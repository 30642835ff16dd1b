"""The retail sales warehouse: its model, profit mart, reports and predictions."""
