"""Analysis of orders and active seats against the price lists."""
