"""Column expressions shared by the operators: point validity, distance, labels and text parsing."""
