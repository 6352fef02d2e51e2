"""Reports on revenue, customers and products, computed from silver orders."""
