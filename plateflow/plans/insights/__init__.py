"""Reports on revenue, customers, baskets and restaurants."""
