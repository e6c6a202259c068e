"""Shop analytics derived from logs: payments, orders, products and shoppers."""
