"""Two small order datasets whose expected results can be calculated by hand."""

from tests.support import order

# Ten valid orders covering five days, six customers and all four categories.
SAMPLE = [
    order(1, "C001", "Laptop", 1, 999.99, "2025-01-15 10:30"),
    order(2, "C002", "Mouse", 3, 25.50, "2025-01-15 11:00"),
    order(3, "C001", "Keyboard", 1, 75.00, "2025-01-16 09:15"),
    order(4, "C003", "Monitor", 2, 450.00, "2025-01-16 14:00"),
    order(5, "C004", "Headset", 1, 120.00, "2025-01-17 08:45"),
    order(6, "C002", "USB Hub", 2, 35.00, "2025-01-17 16:30"),
    order(7, "C005", "Webcam", 1, 89.99, "2025-01-18 10:00"),
    order(8, "C003", "Laptop", 1, 1099.99, "2025-01-18 11:20"),
    order(9, "C006", "Tablet", 1, 599.99, "2025-01-19 13:00"),
    order(10, "C004", "Charger", 3, 29.99, "2025-01-19 15:45"),
]

# Synthetic rows that the batch quality gates and the streaming rules handle differently.
EDGE_CASES = [
    order(None, "C1", "Laptop", 1, 10.0, "2025-02-01 00:00"),
    order(2, "C2", "Mouse", 0, 10.0),
    order(3, "C2", "Mouse", -1, 10.0),
    order(4, "C2", "Mouse", -1, -10.0),
    order(5, "C3", "Webcam", None, 10.0),
    order(6, "C3", "Webcam", 1, 0.0),
    order(7, None, "laptop", 1, 10.0),
    order(8, "C3", None, 2, 10.0, "2025-02-01 23:59"),
    order(8, "C3", None, 2, 10.0, "2025-02-01 23:59"),
    order(10, "C4", "Tablet", 1, 10.0, None),
]
