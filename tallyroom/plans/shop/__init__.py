"""Constraint-checked loading and reporting for the shop's customers, products, orders and items."""
