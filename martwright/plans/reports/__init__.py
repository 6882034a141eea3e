"""Reports on sales, customers, products, deliveries and locations."""
