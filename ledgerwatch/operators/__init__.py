"""DataFrame operators: daily aggregation, trailing windows and rule scoring."""
